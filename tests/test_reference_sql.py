"""Every query with reference SQL returns the same rows as that SQL run by DuckDB."""

import decimal
import math
import os

import duckdb
import pytest

from rfmlens.operators.reference_sql import available, reference_sql
from rfmlens.plans import jobs, runs

TABLES = ["invoice_lines", "late_lines", "feature_snapshots", "lookup_requests", "segment_catalog"]
HELPERS = {"segment_points"}
NAMES = [n for n in available() if n not in HELPERS]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _folders(data_root):
    out = [data_root / "sf0.001"]
    if (data_root / "odd").is_dir():
        out.append(data_root / "odd")
    return out


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        for t in TABLES:
            path = folder / f"{t}.parquet"
            if os.path.exists(path):
                con.sql(f"create view {t} as select * from '{path}'")
        cons[str(folder)] = con
    return cons


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, duck, name):
    for folder, con in duck.items():
        expected = _rows(con.sql(reference_sql(name)).fetchall())
        query = getattr(jobs, name, None) or getattr(runs, name)
        got = _rows(query(spark, folder).collect())
        assert got == expected, f"{name} differs on {folder}"
