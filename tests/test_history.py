"""Month-end snapshots equal a full scoring of the lines dated before them; exports come back as text."""

import datetime as dt

from pyspark.sql import functions as F

from rfmlens.operators import segments
from rfmlens.plans import jobs
from rfmlens.sources import tables


def test_month_end_equals_scoring_up_to_then(spark, small_dir):
    history = jobs.monthly_segment_history(spark, small_dir).cache()
    dated = jobs.clean_lines(spark, small_dir).where("invoice_date is not null")
    columns = ["customer_id", "recency", "frequency", "r_score", "fm_score", "segment"]
    for month, end in [(dt.date(2023, 6, 1), dt.datetime(2023, 7, 1)), (dt.date(2024, 11, 1), dt.datetime(2024, 12, 1))]:
        expected = segments.segment_customers_from_clean(dated.where(F.col("invoice_date") < F.lit(end).cast("timestamp_ntz")), end)
        got = history.where(F.col("month") == month)
        assert sorted(map(tuple, got.select(columns).collect())) == sorted(map(tuple, expected.select(columns).collect()))
    june, july = (
        {r["customer_id"]: r for r in history.where(F.col("month") == dt.date(2023, m, 1)).collect()} for m in (6, 7)
    )
    assert all(r["previous_segment"] == (june[c]["segment"] if c in june else None) for c, r in july.items())


def test_exports_keep_their_text(spark, tmp_path):
    text = 'invoice,stock_code,description,quantity,invoice_date,price,customer_id,country\n'
    text += '001," A ","say ""x"", \\ y",2,2024-01-02 03:04:05,1.25,7.0,NA\n,,nan,,1/2/2024 3:04,,,\n'
    (tmp_path / "a.csv").write_text(text)
    (tmp_path / "b.csv").write_text(text)
    rows = [tuple(r) for r in tables.load_exports(spark, str(tmp_path)).collect()]
    first = next(r for r in rows if r[0] == "001")
    assert first[:4] == ("001", " A ", 'say "x", \\ y', 2) and float(first[5]) == 1.25 and first[6:] == (7.0, "NA")
    assert rows.count(first) == 2 and rows.count((None, None, "nan", None, None, None, None, None)) == 2
