"""Metrics, DBSCAN and K-Means against brute-force NumPy versions on small made-up point sets."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rfmlens.operators import boxes, dbscan, distance_sums, kmeans, metrics
from rfmlens.plans import clustering

FEATS = ["a", "b", "c"]


def _points(spark, X, labels=None):
    rows = [(i + 1, *map(float, X[i])) + ((int(labels[i]),) if labels is not None else ()) for i in range(len(X))]
    schema = "customer_id long, a double, b double, c double" + (", label int" if labels is not None else "")
    return spark.createDataFrame(rows, schema)


def brute_silhouette(X, lab):
    d = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    s = []
    for i in range(len(X)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append(0.0 if a == 0 and b == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(3)
    centers = np.array([[0, 0, 0], [4, 4, 0], [0, 4, 4]])
    X = np.vstack([c + rng.normal(scale=0.4, size=(40, 3)) for c in centers])
    lab = np.repeat([0, 1, 2], 40)
    lab[5] = 7  # a singleton label
    return X, lab


def test_metrics_match_brute_force(spark, blobs):
    X, lab = blobs
    df = _points(spark, X, lab)
    sil = metrics.silhouette(df, FEATS).first()
    assert sil["n_labels"] == 4
    assert sil["silhouette"] == pytest.approx(brute_silhouette(X, lab), abs=1e-9)
    cents = {c: X[lab == c].mean(0) for c in set(lab)}
    w = sum(((X[lab == c] - m) ** 2).sum() for c, m in cents.items())
    assert metrics.inertia(df, FEATS).first()["inertia"] == pytest.approx(w)
    mean = X.mean(0)
    b = sum((lab == c).sum() * ((m - mean) ** 2).sum() for c, m in cents.items())
    k, n = 4, len(X)
    assert metrics.calinski_harabasz(df, FEATS).first()["calinski_harabasz"] == pytest.approx((b / (k - 1)) / (w / (n - k)))
    s = {c: np.sqrt(((X[lab == c] - m) ** 2).sum(1)).mean() for c, m in cents.items()}
    db = np.mean([max((s[i] + s[j]) / np.sqrt(((cents[i] - cents[j]) ** 2).sum()) for j in cents if j != i)
                  for i in cents])
    assert metrics.davies_bouldin(df, FEATS).first()["davies_bouldin"] == pytest.approx(db)


def test_silhouette_small_blocks_agree(spark, blobs):
    X, lab = blobs
    df = _points(spark, X, lab)
    many = metrics.silhouettes(df, FEATS, ["label"], block_rows=17).first()["silhouette"]
    assert many == pytest.approx(brute_silhouette(X, lab), abs=1e-9)


def test_silhouette_of_blocks_that_see_each_other_from_afar(spark):
    X = np.random.default_rng(8).normal(size=(4000, 3)) * [3, 1, 0.2]
    lab = (X[:, 0] > 0) + 2 * (X[:, 1] > 0.5)
    found = metrics.silhouettes(_points(spark, X, lab), FEATS, ["label"], block_rows=700).first()["silhouette"]
    assert found == pytest.approx(brute_silhouette(X, lab), abs=1e-9)


def test_silhouette_of_no_points(spark):
    assert metrics.silhouettes(_points(spark, np.zeros((1, 3)), [0]).where("label > 0"), FEATS, ["label"]).isEmpty()


def test_distance_sums_compare_ever_fewer_of_all_pairs(monkeypatch):
    add, compared = distance_sums._add_sums, []

    def counted(sums, at, masses):
        compared[-1] += len(at) * len(masses.at)
        add(sums, at, masses)

    monkeypatch.setattr(distance_sums, "_add_sums", counted)
    for n in (10_000, 40_000):
        X = np.random.default_rng(5).normal(size=(n, 3)) * [1, 1, 0]
        groups, rows = (X[:, :1] > 0).astype(int), []
        compared.append(0)
        tree = distance_sums.grow(X, groups, np.ones(n))
        for leaf, sums in distance_sums.distance_sums(tree, [tree], 2):
            rows.extend(leaf.rows)
            gaps = np.sqrt(((X[leaf.rows[0]] - X) ** 2).sum(axis=1))
            assert sums[0] == pytest.approx([gaps[groups[:, 0] == g].sum() for g in (0, 1)], rel=1e-7)
        assert sorted(rows) == list(range(n))
    # Four times the points have sixteen times the pairs.
    assert compared[1] < 6 * compared[0]


def brute_dbscan(X, eps, ms):
    d = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= ms
    comp = -np.ones(len(X), int)
    c = 0
    for i in range(len(X)):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], c
            while stack:
                j = stack.pop()
                for k in np.nonzero(nb[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    lab = np.where(core, comp, -1)
    for i in np.nonzero(~core)[0]:
        cs = comp[nb[i] & core]
        if len(cs):
            lab[i] = cs.min()
    return lab


def test_dbscan_grid_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    X = np.vstack([rng.normal(size=(70, 3)), rng.normal(loc=3, scale=0.5, size=(30, 3))])
    eps_list, ms_list = [0.5, 0.9], [3, 6]
    labels = dbscan.dbscan_grid_labels(_points(spark, X), FEATS, eps_list, ms_list).toPandas()
    for s, (eps, ms) in enumerate([(e, m) for e in eps_list for m in ms_list]):
        got = labels[labels.setting == s].set_index("customer_id").loc[range(1, len(X) + 1), "cluster"].to_numpy()
        assert (got == brute_dbscan(X, eps, ms)).all(), (eps, ms)


def test_split_boxes_give_what_brute_force_gives(spark, monkeypatch):
    monkeypatch.setattr(boxes, "LEAF_POINTS", 4)
    rng = np.random.default_rng(2)
    X = np.vstack([rng.normal(scale=0.3, size=(150, 3)), rng.normal(loc=1.2, scale=0.2, size=(100, 3)), rng.uniform(-3, 3, size=(30, 3))]).round(1)
    df = _points(spark, X)
    gaps = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    for eps in (0.5, 1.1):
        counts = dbscan.core_points(df, FEATS, eps, 6).orderBy("customer_id").collect()
        assert [r["n_neighbors"] for r in counts] == (gaps <= eps).sum(axis=1).tolist()
        labels = dbscan.dbscan(df, FEATS, eps, 6).orderBy("customer_id").collect()
        assert [r["cluster"] for r in labels] == brute_dbscan(X, eps, 6).tolist()


def test_a_dense_place_takes_no_distances(spark, monkeypatch):
    spread = "cast((id * 7919 % 10007) / 10007.0 * 0.1 as double)"
    dense = spark.range(40_000).selectExpr("id as customer_id", f"{spread} as a", f"{spread} * 0.5 as b", "0.05D as c")
    far = spark.createDataFrame([(50_000 + i, 9.0, 9.0, 9.0 + i) for i in range(3)], dense.schema)
    points = dense.unionByName(far)
    monkeypatch.setattr(boxes, "compared_leaves", lambda pairs, *_: pairs.withColumn("near", F.lit(None).cast("array<bigint>")).withColumn("at_a", F.raise_error(F.lit("points were compared")).cast("array<double>")))
    counts = dbscan.core_points(points, FEATS, eps=0.7).groupBy("n_neighbors").count().collect()
    assert sorted(map(tuple, counts)) == [(1, 3), (40_000, 40_000)]
    labels = dbscan.dbscan(points, FEATS, eps=0.7).groupBy("cluster").count().collect()
    assert sorted(map(tuple, labels)) == [(-1, 3), (0, 40_000)]


def test_neighbouring_dense_cells_are_linked_without_trees(spark, monkeypatch):
    def grown(*_):
        raise AssertionError("a chain of links connects all cells already")

    X = np.random.default_rng(8).uniform(0, 2, size=(600, 3))
    df, expected = _points(spark, X), brute_dbscan(X, 1.0, 3)
    monkeypatch.setattr(boxes, "grow_trees", grown)
    assert [r["cluster"] for r in dbscan.dbscan(df, FEATS, 1.0, 3).orderBy("customer_id").collect()] == expected.tolist()


def test_equal_labellings_are_weighed_once():
    X, label = np.random.default_rng(9).normal(size=(3000, 3)), np.arange(3000) % 2
    groups = np.column_stack([label, label + 2, label + 4])
    box, sums = distance_sums.grow(X, groups, np.ones(3000)), np.zeros((3000, 6))
    assert box.seen.merged[0].shape[1] == 2
    for leaf, found in distance_sums.distance_sums(box, [box], 6):
        sums[leaf.rows] = found
    gaps = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    assert np.allclose(sums, np.tile(np.column_stack([gaps[:, label == c].sum(axis=1) for c in (0, 1)]), 3), rtol=1e-6)


def test_points_exactly_eps_apart_are_neighbours(spark):
    X = np.array([[0.0, 0.0, 0.0], [0.5, 0.0, 0.0], [5.0, 5.0, 5.0]])
    counts = dbscan.core_points(_points(spark, X), FEATS, eps=0.5, min_samples=2).orderBy("customer_id").collect()
    assert [r["n_neighbors"] for r in counts] == [2, 2, 1]


def test_border_point_joins_lower_cluster(spark):
    left = [[0.0, 0, 0], [0.1, 0, 0], [0.2, 0, 0], [0.3, 0, 0]]
    right = [[1.1, 0, 0], [1.2, 0, 0], [1.3, 0, 0], [1.4, 0, 0]]
    X = np.array(left + right + [[0.7, 0, 0]])
    lab = dbscan.dbscan(_points(spark, X), FEATS, eps=0.45, min_samples=4).orderBy("customer_id").collect()
    assert [r["cluster"] for r in lab] == [0, 0, 0, 0, 1, 1, 1, 1, 0]


def test_kmeans_recovers_blobs(spark, blobs):
    X, _ = blobs
    fit = kmeans.fit_kmeans(_points(spark, X), 3, FEATS)
    got = np.array([r["cluster"] for r in fit.labels.orderBy("customer_id").collect()])
    assert list(got[[0, 40, 80]]) == [0, 1, 2]
    assert (got == np.repeat([0, 1, 2], 40)).all()
    cents = np.array([[r[f] for f in FEATS] for r in fit.centroids.orderBy("cluster").collect()])
    nearest = np.argmin(((X[:, None] - cents[None]) ** 2).sum(-1), axis=1)
    assert (nearest == got).all()


def test_no_customer_can_improve_the_fit(spark):
    X = np.random.default_rng(5).normal(size=(90, 3))
    fits = kmeans.fit_all(_points(spark, X), list(range(2, 11)), FEATS)
    for k, fit in fits.items():
        label = np.array([r["cluster"] for r in fit.labels.orderBy("customer_id").collect()])
        assert sorted(set(label)) == list(range(k))
        assert [int(np.flatnonzero(label == c)[0]) for c in range(k)] == sorted(int(np.flatnonzero(label == c)[0]) for c in range(k))
        size = np.bincount(label)
        means = np.array([X[label == c].mean(axis=0) for c in range(k)])
        gap = ((X[:, None] - means[None]) ** 2).sum(-1)
        own = gap[np.arange(len(X)), label]
        assert fit.inertia == pytest.approx(own.sum(), rel=1e-6)
        leave = np.where(size[label] > 1, own * size[label] / np.maximum(size[label] - 1, 1), 0)
        join = gap * size / (size + 1)
        join[np.arange(len(X)), label] = np.inf
        assert (leave - join.min(axis=1)).max() <= kmeans.TOLERANCE + 1e-9


def test_a_converged_start_saves_rounds(spark, monkeypatch):
    X = np.random.default_rng(6).normal(size=(3000, 3))
    rounds = []
    monkeypatch.setattr(kmeans, "_round_sums", lambda *args, usual=kmeans._round_sums: rounds.append(1) or usual(*args))
    kmeans.fit_centroids(_points(spark, X), [2, 5, 9], FEATS)
    with_sample = len(rounds)
    monkeypatch.setattr(kmeans, "_converged_on", lambda sample, k, centres: (centres, np.ones(len(centres))))
    kmeans.fit_centroids(_points(spark, X[:1000]), [2, 5, 9], FEATS)
    assert with_sample * 4 <= len(rounds) - with_sample


def test_neighbours_are_counted_a_few_boxes_at_a_time(spark, monkeypatch):
    X, usual = np.random.default_rng(9).normal(size=(300, 3)), boxes.near_weights

    def watched(dimensions):
        count = usual(dimensions).func

        @F.arrow_udf("array<bigint>")
        def near(a: pa.Array, b: pa.Array, weights: pa.Array, radius: pa.Array) -> pa.Array:
            assert len(a) <= 5
            return count(a, b, weights, radius)

        return near

    monkeypatch.setattr(boxes, "near_weights", watched)
    monkeypatch.setattr(boxes, "HELD_PAIRS", 5, raising=False)
    found = dbscan.core_points(_points(spark, X), FEATS).orderBy("customer_id").collect()
    gap = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    assert [r["n_neighbors"] for r in found] == (gap <= 0.7).sum(axis=1).tolist()


def test_few_jobs_fit_many_customers(spark, monkeypatch):
    X = np.random.default_rng(8).normal(size=(30_000, 3)).round(2)
    X[1::3] = X[::3]
    z = spark.createDataFrame(pd.DataFrame(X, columns=FEATS))
    rounds = []
    monkeypatch.setattr(kmeans, "_round_sums", lambda *args, usual=kmeans._round_sums: rounds.append(1) or usual(*args))
    fitted = kmeans.fit_centroids(z, [3, 7, 10], FEATS)
    assert len(rounds) <= 12
    for centres, cost in fitted.values():
        gap = ((X[:, None] - centres[None]) ** 2).sum(-1)
        own = gap.argmin(axis=1)
        assert cost == pytest.approx(gap.min(axis=1).sum())
        assert np.abs(np.array([X[own == c].mean(axis=0) for c in range(len(centres))]) - centres).max() < 1e-5


def test_fewer_points_than_clusters(spark):
    X = np.array([[0.0, 0, 0], [0, 0, 0], [1, 1, 1]])
    labels = kmeans.fit_kmeans(_points(spark, X), 5, FEATS).labels.orderBy("customer_id").collect()
    assert [r["cluster"] for r in labels] == [0, 0, 1]


def test_more_than_ten_thousand_labels(spark):
    n = 10_500
    points = spark.range(n * 2).selectExpr(
        "id as customer_id", "cast(id div 2 as double) as a", "cast(id % 2 as double) as b", "0.0D as c", "id div 2 as label"
    )
    row = metrics.davies_bouldin(points, FEATS).first()
    assert row["n_labels"] == n and row["davies_bouldin"] == pytest.approx(1.0)


def test_sampled_silhouette(spark, blobs):
    X, lab = blobs
    whole = metrics.approx_silhouette(_points(spark, X, lab), FEATS).first()
    assert not whole["is_estimate"] and whole["silhouette"] == pytest.approx(brute_silhouette(X, lab))
    part = metrics.approx_silhouette(_points(spark, X, lab), FEATS, max_points=60).first()
    assert part["is_estimate"] and part["silhouette"] == pytest.approx(brute_silhouette(X, lab), abs=0.1)


def test_profiles_names_and_comparison(spark):
    table = spark.createDataFrame(
        [(1, 10, 1, 5.0, 1, 1, 1), (2, 20, 3, 7.0, 1, 2, 1), (3, 1, 9, 90.0, 5, 5, 5), (4, None, 1, 1.0, None, 1, 1)],
        "customer_id long, recency long, frequency long, monetary double, r_score int, f_score int, m_score int",
    )
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, -1)], "customer_id long, cluster int")
    profiles = clustering.cluster_profiles(table, labels)
    assert sorted(map(tuple, profiles.collect()))[1:] == [(0, 15.0, 2.0, 6.0, 2, 50.0), (1, 1.0, 9.0, 90.0, 1, 25.0)]
    radar = {(r["name"], r["metric"]): r["value"] for r in clustering.cluster_radar(profiles).collect()}
    assert radar[("0", "Monetary")] == 6.0 and radar[("-1", "Recency")] == 0.0
    named = {r["customer_id"]: r["cluster_label"] for r in clustering.label_clusters(table, labels).collect()}
    assert named == {3: "Champions", 1: "Need Attention", 2: "Need Attention", 4: "Hibernating"}
    attached = clustering.attach_clusters(table, labels.where("cluster >= 0"))
    assert {r["customer_id"]: r["kmeans_cluster"] for r in attached.collect()} == {1: 0, 2: 0, 3: 1, 4: None}


def test_assignment_to_saved_centroids(spark):
    centroids = spark.createDataFrame([(0, 0.0, 0.0, 0.0), (1, 2.0, 0.0, 0.0)], "cluster int, a double, b double, c double")
    found = kmeans.assign_nearest(_points(spark, np.array([[0.9, 0, 0], [1.0, 0, 0], [1.1, 0, 0]])), centroids, FEATS)
    assert [r["cluster"] for r in found.orderBy("customer_id").collect()] == [0, 0, 1]


def test_best_settings_are_chosen(spark, blobs):
    X, _ = blobs
    z = _points(spark, X)
    sweep = clustering.kmeans_sweep(z, FEATS, [2, 3, 4])
    search = clustering.density_search(z, FEATS, [0.3, 1.0], [5])
    assert sweep.best_k == 3 and search.best.first()["eps"] == 1.0
    compared = {r["method"]: (r["clusters"], r["noise_points"]) for r in clustering.compare_methods(sweep, search).collect()}
    assert compared["K-Means"] == (3, 0) and compared["DBSCAN"][0] == 3


def test_equal_density_labellings_are_scored_once(spark, blobs, monkeypatch):
    X, _ = blobs
    asked, score = [], metrics.silhouettes

    def noted(points, features, labellings, *rest):
        asked.extend(labellings)
        return score(points, features, labellings, *rest)

    monkeypatch.setattr(metrics, "silhouettes", noted)
    grid = clustering.density_search(_points(spark, X), FEATS, [0.9, 1.0], [3, 4]).grid.toPandas()
    labels = {(eps, ms): brute_dbscan(X, eps, ms) for eps in (0.9, 1.0) for ms in (3, 4)}
    kept = {setting: found for setting, found in labels.items() if found.max() >= 1}
    assert len(asked) == len({found.tobytes() for found in kept.values()}) < len(kept) == len(grid)
    for row in grid.itertuples():
        assert row.silhouette == pytest.approx(brute_silhouette(X, kept[row.eps, row.min_samples]))

def test_centroids_travel_over_cells(spark, monkeypatch):
    """Centroids that start far from where they end take few jobs over all places."""
    draw = np.random.default_rng(5)
    X = draw.normal(size=(6000, 3))
    monkeypatch.setattr(kmeans, "START_SAMPLE", 500)
    monkeypatch.setattr(kmeans, "BORDER_PLACES", 60)
    converge, follow, jobs = kmeans._converged_on_cells, kmeans._followed, []

    def misled(*given):
        found = converge(*given)
        return found if jobs else {k: (centres * 0.2 + 1, n) for k, (centres, n) in found.items()}

    def counted(*given):
        jobs.append(given[0])
        return follow(*given)

    monkeypatch.setattr(kmeans, "_converged_on_cells", misled)
    monkeypatch.setattr(kmeans, "_followed", counted)
    kmeans.fit_centroids(_points(spark, X), [4], FEATS)
    assert len(jobs) <= 12
