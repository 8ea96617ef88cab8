"""Store web pages as WARC archives and read chosen records back by their place.

Each task streams its pages into an archive of its own, one gzip member a record, and the first
result is an index: a row per record with its archive, offset, length, URL and payload digest.
The index alone says which archives count, so what a lost or repeated task left behind is never
read. Readers select rows of the index; those of an archive are sorted by offset, and records that
lie close together are fetched with one read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.common import read_table, stored
from rfmlens.session import work_root

#: Equal payloads of at least so many bytes are stored once.
LEAST_SHARED_BYTES = 100
#: Records at most so far apart are fetched together, up to so many bytes at once.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Level of compression; higher ones cost much time for little space.
GZIP_LEVEL = 3

INDEX = "archive string, offset bigint, length bigint, url string, payload_digest string, page_id bigint, record_type string, refers_to bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"

RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None) -> str:
    """A name for a page's record that other records can work out from the page's number."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}') if page_id is not None else uuid.uuid4()}>"


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _one_line(url: str | None) -> str | None:
    """A URL without the control characters and spaces that would end its header line."""
    return None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", url)


def build_record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of its page but not the payload."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["payload_bytes"]})
    block = http if page["record_type"] == REVISIT else http + payload
    header = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _one_line(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-Number": page["page_id"],
    }
    if page["record_type"] == REVISIT:
        header |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _record_id(page["refers_to"]), "Refers-To-Page-Number": page["refers_to"]}
    return _header("WARC/1.1", header) + block + b"\r\n\r\n"


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict:
    """The page that a record holds; the digest of a stored payload must be the one in its header."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(header)
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    whole = fields["WARC-Type"] == RESPONSE
    if whole and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not have the digest in its header")
    number, refers_to = fields.get("Page-Number"), fields.get("Refers-To-Page-Number")
    return {
        "page_id": None if number is None else int(number),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": None if refers_to is None else int(refers_to),
        "payload_bytes": len(payload) if whole else int(_fields(http)["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if whole else None,
    }


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Add digest and size of each page's payload, and which page's record holds it.

    Of equal payloads of at least ``least_bytes`` the one with the smallest ``page_id`` is a response,
    as are rows that repeat it; the others revisit it. A payload that only rows without ``page_id`` hold
    has no record to refer to, so all of them are responses. Only digests are shuffled to find repeated
    payloads. Those are stored, so that Spark knows their size: it broadcasts them if they are few and
    pages stay where they are; if not, it splits the pages of a common payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    described = pages.select("page_id", "url", "html", F.octet_length(payload).cast("bigint").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"))
    repeated = stored(
        described.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1 and first is not null")
        .drop("copies")
    )
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return described.join(repeated, "payload_digest", "left").select(
        *described.columns,
        F.when(revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"),
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_SHARED_BYTES, date: datetime | None = None) -> DataFrame:
    """Write every page as a WARC record under ``folder`` and return the stored index.

    ``folder`` is a path or URI that all executors reach. Returns ``archive``, ``offset``, ``length``,
    ``url``, ``payload_digest``, ``page_id``, ``record_type`` and ``refers_to`` for every row. The payload
    is ``html`` in UTF-8; a null one is empty. Rows that repeat a ``page_id`` get a record each; a null
    ``page_id`` or ``url`` is left out of the record; other columns are ignored; an empty table gives no
    records. A task holds one record at a time.
    """
    written = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        archive, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                page = batch.slice(i, 1).to_pylist()[0]
                packer = zlib.compressobj(GZIP_LEVEL, wbits=31)
                member = packer.compress(build_record(page, written)) + packer.flush()
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{archive}", compression=None)
                out.write(member)
                rows.append({**page, "archive": archive, "offset": offset, "length": len(member)})
                offset += len(member)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _INDEX_FIELDS)
        if out is not None:
            out.close()

    return stored(mark_revisits(pages, least_bytes).mapInArrow(write, INDEX))


_INDEX_FIELDS = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
    ("payload_digest", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
])
_RECORD_FIELDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def _file_system(folder: str) -> tuple[FileSystem, str]:
    files, root = FileSystem.from_uri(folder)
    return files, root.rstrip("/")


def joined_ranges(places: Iterator[tuple[str, int, int]], gap: int = GAP_BYTES, most: int = READ_BYTES) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted (archive, offset, length) into reads: archive, start, end, and the places inside.

    Records join a read if they begin at most ``gap`` bytes after it and leave it within ``most`` bytes;
    a longer record is a read of its own.
    """
    held = None
    for archive, offset, length in places:
        end = offset + length
        if held and held[0] == archive and offset - held[2] <= gap and end - held[1] <= most:
            held = archive, held[1], max(held[2], end), held[3]
            held[3].append((offset, length))
            continue
        if held:
            yield held
        held = archive, offset, end, [(offset, length)]
    if held:
        yield held


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that rows of an index name.

    Returns the columns of ``RECORDS``; ``payload`` is null for revisits. The rows may be any selection of
    an index that ``write_archives`` returned for ``folder``. Those of one archive, which holds what one
    task wrote, meet in one task and are read in the order of their offsets.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        places = (place for batch in batches for place in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))))
        name, source = None, None
        for archive, start, end, inside in joined_ranges(places):
            if archive != name:
                if source is not None:
                    source.close()
                name, source = archive, files.open_input_file(f"{root}/{archive}")
            data = source.read_at(end - start, start)
            rows, held = [], 0
            for offset, length in inside:
                rows.append(parse_record(zlib.decompress(data[offset - start : offset - start + length], wbits=31)))
                held += len(rows[-1]["payload"] or b"")
                if held > READ_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_FIELDS)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_FIELDS)
        if source is not None:
            source.close()

    places = index.select("archive", "offset", "length").repartition("archive").sortWithinPartitions("archive", "offset")
    return places.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read all records back: size, digest and kind of each."""
    folder = f"{work_root(spark)}/llm/{uuid.uuid4().hex}-archives"
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
