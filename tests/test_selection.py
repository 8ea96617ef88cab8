"""Keys at chosen ranks, buckets and percentiles against sorting everything."""

import random

import numpy as np
import pytest

from rfmlens.operators import quantiles, selection, segments


@pytest.fixture(params=["few keys fit the driver", "everything fits"])
def limits(request, monkeypatch):
    if request.param == "few keys fit the driver":
        monkeypatch.setattr(selection, "HELD_KEYS", 60)
        monkeypatch.setattr(selection, "SAMPLED_KEYS", 100)


def test_keys_equal_those_of_a_sorted_table(spark, limits):
    draw = random.Random(1)
    # A third of the values are the same, so most borders fall between ids.
    rows = [(m, draw.choice([5.0, draw.random() * 10, float(draw.randint(0, 9))]), i) for m in ("a", "b") for i in range(3000)]
    rows += [("a", None, 3000), ("lone", 1.5, 7)]
    table = spark.createDataFrame(rows, "metric string, value double, id bigint").repartition(5)
    found = selection.keys_at_ranks(table, lambda n: {1, n // 3 + 1, n // 2 + 1, n})
    for metric, own in found.items():
        ordered = sorted((v, i) for m, v, i in rows if m == metric and v is not None)
        assert own.count == len(ordered)
        assert own.keys == {rank: ordered[rank - 1] for rank in {1, len(ordered) // 3 + 1, len(ordered) // 2 + 1, len(ordered)}}
    assert set(found) == {"a", "b", "lone"}
    assert selection.keys_at_ranks(table.limit(0), lambda n: {1}) == {}


def test_scores_follow_the_ranks(spark, limits):
    draw = random.Random(2)
    rows = [(i, draw.choice([None, draw.randint(0, 30)]), draw.randint(1, 4), str(draw.randint(0, 500) / 4)) for i in range(1, 700)]
    table = spark.createDataFrame(rows, "customer_id bigint, recency bigint, frequency bigint, monetary string")
    scored = segments.rfm_scores(table.withColumn("monetary", table.monetary.cast("decimal(38,4)")), q=5)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    found = {r["customer_id"]: (r["r_score"], r["f_score"], r["m_score"]) for r in scored.collect()}

    def buckets(column):
        ordered = sorted((float(r[column]), r[0]) for r in rows if r[column] is not None)
        return {i: max(1, -(-place * 5 // (len(ordered) - 1))) for place, (_, i) in enumerate(ordered)}

    r, f, m = (buckets(column) for column in (1, 2, 3))
    assert found == {i: (6 - r[i] if i in r else None, f[i], m[i]) for i in found}


def test_percentiles_interpolate(spark, limits):
    values = np.random.default_rng(3).integers(0, 50, 801).astype(float)
    table = spark.createDataFrame([("x", float(v), i) for i, v in enumerate(values)], "metric string, value double, customer_id bigint")
    row = quantiles.percentile_columns(table, {"low": 0.0, "q1": 0.25, "odd": 0.333, "high": 1.0}).first()
    assert list(row)[1:] == pytest.approx(np.quantile(values, [0, 0.25, 0.333, 1]).tolist())


def test_keys_are_computed_once(spark, monkeypatch):
    monkeypatch.setattr(selection, "HELD_KEYS", 60)
    monkeypatch.setattr(selection, "SAMPLED_KEYS", 100)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    table = spark.range(3000).selectExpr("'a' as metric", "cast(id % 700 as double) as value", "id")
    selection.keys_at_ranks(table.mapInArrow(counted, table.schema), lambda n: {n // 2})
    assert seen.value == 3000
