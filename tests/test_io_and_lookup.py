"""Stage versions, CSV round trips and typed customer-number parsing (inputs made up for the test)."""

import pytest
from pyspark.sql import functions as F

from rfmlens.functions.columns import truncate_to_long, typed_number
from rfmlens.sources import schemas, stages


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_path):
    rows = [(1, 10, 2, 5.5, 5, 1, 4, "514", 2, "Can't Lose, maybe \"quoted\"", 2.3, 1.1, 1.8),
            (2, None, 1, 0.0, None, 1, 1, None, 1, "Other", None, 0.69, 0.0)]
    df = spark.createDataFrame(rows, schemas.SEGMENT_TABLE)
    path = stages.write_csv_version(df, str(tmp_path / "out"))
    back = stages.read_csv_version(spark, path, schemas.SEGMENT_TABLE)
    assert sorted(back.collect()) == sorted(df.collect())


def test_latest_committed_version_wins(spark, tmp_path):
    root = str(tmp_path / "stage")
    assert stages.read_latest(spark, root) is None
    stages.write_version(spark.range(3), root)
    stages.write_version(spark.range(5), root)
    assert stages.read_latest(spark, root).count() == 5
    (tmp_path / "stage" / "v=999999999999999-partial").mkdir()
    assert stages.read_latest(spark, root).count() == 5


@pytest.mark.parametrize("text,expected", [
    ("12345", 12345), ("12345.0", 12345), (" 12345 ", 12345), ("1.2345e4", 12345), ("12345.7", 12345),
    ("１２３", 123), ("1_000", 1000), ("-5", -5), (".5", 0), (".", None), ("+7", 7),
    ("abc", None), ("nan", None), ("inf", None), ("0x1F", None), ("1,234", None), ("", None), (None, None),
    ("1e400", None), ("1__0", None),
])
def test_typed_numbers(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(truncate_to_long(typed_number("t")).alias("v")).first()["v"]
    assert got == expected


def test_out_of_range_number_has_no_customer(spark):
    df = spark.createDataFrame([("1e30",)], "t string")
    row = df.select(typed_number("t").alias("x"), truncate_to_long(typed_number("t")).alias("v")).first()
    assert row["x"] is not None and row["v"] is None
    assert df.select(F.lit(1)).count() == 1
