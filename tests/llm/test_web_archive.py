"""Archives of made-up pages: round trips, selected reads, and the format of the files."""

import gzip
import hashlib
import random
from datetime import datetime, timezone
from pathlib import Path

import pytest

from rfmlens.llm.web_archive import archived_pages, joined_ranges, parse_record, read_records, write_archives

SAME = "<p>The same page at several places.</p>" * 5
PAGES = [
    (3, "http://a.example/x", SAME), (1, "http://b.example/é", SAME), (2, None, SAME), (1, "http://b.example/again", SAME), (None, "http://c.example", SAME),
    (4, "http://a.example/two\r\nlines: here", "short"), (5, "http://d.example", "short"), (6, "", None), (7, "http://e.example", ""),
    (8, "http://f.example", "a\r\n\r\nWARC/1.1\r\n\r\n" * 20), (9, "http://g.example", "日本" * 2_000_000), (None, "http://h.example", "alone " * 40), (None, None, "alone " * 40),
]
SCHEMA = "page_id bigint, url string, html string, payload string, offset int"


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*row, "kept", 1) for row in PAGES], SCHEMA).repartition(3)


def expected_rows():
    rows = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first = min((p for p, _, h in PAGES if p is not None and (h or "").encode() == payload), default=None)
        revisit = len(payload) >= 100 and first is not None and page_id != first
        rows.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(rows, key=str)


def test_every_page_comes_back(spark, pages, tmp_path):
    index = write_archives(pages, f"file://{tmp_path}/archives")
    records = read_records(index, f"file://{tmp_path}/archives").collect()
    found = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in records]
    assert sorted(found, key=str) == expected_rows()
    whole = sorted((r["payload"].decode() for r in records if r["record_type"] == "response"))
    assert whole == sorted((h or "") for (p, _, h) in PAGES if h != SAME or p == 1)
    assert write_archives(pages.limit(0), f"{tmp_path}/none").count() == 0


def test_selected_records_only(spark, pages, tmp_path):
    index = write_archives(pages, str(tmp_path))
    chosen = read_records(index.where("url like 'http://a.example%'"), str(tmp_path))
    assert sorted(r["page_id"] for r in chosen.collect()) == [3, 4]


def test_archives_are_plain_warc_files(spark, pages, tmp_path):
    index = write_archives(pages.coalesce(1), str(tmp_path), date=datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc))
    (archive,) = Path(tmp_path).glob("*.warc.gz")
    data = gzip.decompress(archive.read_bytes())
    at, kinds = 0, []
    while at < len(data):
        header = data[at : data.index(b"\r\n\r\n", at)].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in header[1:])
        assert header[0] == "WARC/1.1" and fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        at = data.index(b"\r\n\r\n", at) + 4 + int(fields["Content-Length"])
        assert data[at : at + 4] == b"\r\n\r\n"
        at += 4
        kinds.append(fields["WARC-Type"])
    assert sorted(kinds) == sorted(row[3] for row in expected_rows())
    assert sum(r["length"] for r in index.collect()) == archive.stat().st_size


def test_damaged_payloads_are_noticed():
    good = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Payload-Digest: sha256:00\r\nContent-Length: 8\r\n\r\nH\r\n\r\nabc\r\n\r\n"
    with pytest.raises(ValueError, match="digest"):
        parse_record(good)


def test_ranges_cover_records_with_few_reads():
    draw, places, at = random.Random(2), [], 0
    for _ in range(500):
        length = draw.randint(1, 300)
        places.append(("a" if len(places) < 250 else "b", at, length))
        at += length + draw.choice([0, 0, 5, 400])
    ranges = list(joined_ranges(iter(places), gap=50, most=1000))
    assert [(a, *place) for a, _, _, inside in ranges for place in inside] == places
    assert all(start <= o and o + n <= end and end - start <= 1000 for _, start, end, inside in ranges for o, n in inside)
    assert len(ranges) < 200
    assert [r[1:3] for r in joined_ranges(iter([("a", 0, 5000), ("a", 5000, 10)]), gap=50, most=1000)] == [(0, 5000), (5000, 5010)]


def test_archived_pages_of_a_stored_table(spark, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect()), key=str) == expected_rows()
