"""Text exports with line breaks inside quotes, cut at any byte (all rows are made up for the test)."""

import csv
import io

import pytest

from rfmlens.sources import schemas, tables
from rfmlens.sources.text_records import quoted_after

ROWS = [
    ("1001", "A1", "plain", "1", "2024-01-01 10:00:00", "1.5", "7.0", "Norway"),
    ("1002", "A2", 'two\nlines, "quoted"\n', "2", "2024-01-01 10:00:00", "2.5", "", "Norway"),
    ("1003", "A3", "\n\n\n" + "long " * 40 + "\n,,,\n" + "more " * 40, "3", "", "", "8.0", "Chad"),
    ("1004", "A4", "windows\r\nbreak é", "4", "junk", "0.125", "9.0", '"\n"'),
    ("1005", "A5", '12" pipe', "5", "2024-01-01 10:00:00", "1.0", "7.0", " Peru "),
]


def export(rows, line_end):
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=line_end).writerows([schemas.RAW_COLUMNS, *rows])
    return text.getvalue().encode()


def typed(rows):
    kinds = {"quantity": int, "price": float, "customer_id": float}
    return sorted((tuple(kinds.get(c, str)(v) if v else None for c, v in zip(schemas.RAW_COLUMNS, row)) for row in rows), key=repr)


@pytest.fixture
def cut_files(spark):
    names = {"spark.sql.files.maxPartitionBytes": None, "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}

    def cut(size):
        for name, value in names.items():
            spark.conf.set(name, value or str(size))

    yield cut
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("size", [7, 31, 64, 111, 500, 100_000])
def test_rows_are_the_same_wherever_files_are_cut(spark, tmp_path, cut_files, size):
    (tmp_path / "a.csv").write_bytes(export(ROWS, "\n") + b"\n\n")
    (tmp_path / "b.csv").write_bytes(export(ROWS[::-1], "\r\n"))
    (tmp_path / "c.csv").write_bytes(export([], "\n"))
    cut_files(size)
    found = tables.read_raw_lines_csv(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=repr) == typed(ROWS * 2)


def test_exports_of_single_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(export([ROWS[0], ROWS[4]], "\n"))
    assert sorted(map(tuple, tables.read_raw_lines_csv(spark, str(tmp_path)).collect()), key=repr) == typed([ROWS[0], ROWS[4]])


def test_a_quote_that_is_never_closed_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(export(ROWS, "\n") + b'1006,A6,"open,1\n')
    with pytest.raises(ValueError, match="never closed"):
        tables.read_raw_lines_csv(spark, str(tmp_path))


@pytest.mark.parametrize("line,quoted,after", [
    ('a,"b', False, True), ('b",c', True, False), ('a""b', True, True), ('12" pipe,x', False, False),
    ('"a","b"', False, False), ('"', False, True), ('"', True, False), ("", True, True), ('"""",x', False, False),
])
def test_quotes_across_lines(line, quoted, after):
    assert quoted_after(line, quoted) is after
