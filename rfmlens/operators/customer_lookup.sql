-- Numeric lookups answered from the segment table; digits of any script read as ASCII.
WITH seg AS {segment_customers},
n AS (SELECT request_id, typed_id,
             translate(regexp_replace(typed_id, '^[\s\p{Z}\x{0b}\x{85}]+|[\s\p{Z}\x{0b}\x{85}]+$', '', 'g'), '{unicode_digits_src}', '{unicode_digits_dst}') AS t
      FROM lookup_requests),
v AS (SELECT request_id, typed_id,
             CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?')
                  THEN TRY_CAST(replace(t, '_', '') AS DOUBLE) END AS x
      FROM n),
p AS (SELECT request_id, typed_id, TRY_CAST(trunc(x) AS BIGINT) AS customer_id FROM v WHERE isfinite(x))
SELECT p.request_id, p.typed_id, p.customer_id, seg.customer_id IS NOT NULL AS found,
       seg.segment, seg.recency, seg.frequency, seg.monetary, seg.r_score, seg.fm_score
FROM p LEFT JOIN seg ON p.customer_id = seg.customer_id
