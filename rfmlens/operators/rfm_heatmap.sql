-- Customer counts per observed R score and observed FM score, zeros filled.
WITH seg AS {segment_customers},
s AS (SELECT * FROM seg WHERE r_score IS NOT NULL),
rv AS (SELECT DISTINCT r_score FROM s), fv AS (SELECT DISTINCT fm_score FROM s),
c AS (SELECT r_score, fm_score, count(*) AS n FROM s GROUP BY r_score, fm_score)
SELECT rv.r_score, fv.fm_score, CAST(coalesce(c.n, 0) AS BIGINT) AS customers
FROM rv CROSS JOIN fv LEFT JOIN c ON c.r_score = rv.r_score AND c.fm_score = fv.fm_score
