"""Web archives (WARC): written with deduplicated, segmented records, and read back whole.

Responses carry their payload in chunked transfer framing.  A response larger
than a segment goes on in continuation records, which name the record they
belong to and their place in it.  Reading groups those, orders them, checks
the total length and undoes the chunks.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = b"\r\n"
CHUNK_BYTES = 8192
#: Records in one archive file; with the segment size this bounds a file.
FILE_RECORDS = 1000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes) -> bytes:
    """Chunked transfer framing: each chunk after its length, then an empty one."""
    parts = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(END, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk is cut short")
        at = line + size + 4


def _record(headers: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def _header(value: str | None) -> str | None:
    """A header value stays on one line."""
    return None if value is None else value.replace("\r", "%0D").replace("\n", "%0A")


def records_of(page: int | None, url: str | None, payload: bytes, first: int | None, first_url: str | None, date: str,
               segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end them.

    ``first`` and ``first_url`` name the page whose payload it repeats, archived on the same ``date``.
    """
    own = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Target-URI": _header(url), "Page-Id": page,
           "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if first is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "WARC-Refers-To-Target-URI": _header(first_url), "WARC-Refers-To-Date": date, "Refers-To-Page-Id": first, **own}, HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + to_chunks(payload)
    parts = [block[at : at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        yield _record({"WARC-Type": "response", **own}, block)
        return
    yield _record({"WARC-Type": "response", "WARC-Segment-Number": 1, **own}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Segment-Number": number,
            "WARC-Segment-Origin-ID": own["WARC-Record-ID"], "WARC-Target-URI": own["WARC-Target-URI"],
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def write_archive(pages: DataFrame, path: str, smallest_revisit: int = 0, segment_bytes: int = 32 << 10,
                  id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: dt.datetime | None = None) -> None:
    """Write one response or revisit per row of ``pages`` as gzipped WARC files under ``path``.

    Of rows with equal payloads of at least ``smallest_revisit`` bytes, that
    with the smallest id is a response and the others revisit it.  A null
    payload counts as empty.  Rows that repeat both id and payload are all
    responses; so is a row with a null id when no equal payload has one.
    All records carry ``date``, a time with its zone, which defaults to now.
    """
    written = (date or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    firsts = rows.filter(F.octet_length("payload") >= smallest_revisit).groupBy("digest").agg(
        F.min("page").alias("first"), F.min_by("url", "page").alias("first_url"))
    ready = rows.join(firsts, "digest", "left").select(
        "page", "url", "payload", F.when(~F.col("first").eqNullSafe(F.col("page")), F.col("first")).alias("first"), "first_url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for row in zip(*batch.columns):
                for record in records_of(*(x.as_py() for x in row), written, segment_bytes):
                    # The writer ends each line, that is each record, with two line ends; its own end takes the place of these.
                    held.append(record)
                    size += len(record)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])

    ready.mapInArrow(write, "record binary").select(F.col("record").cast("string")).write.options(
        lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and the block of each record of an uncompressed archive."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, data[start:at]


def _unzipped(data: bytes) -> bytes:
    """A whole file, whether plain, gzipped at once or gzipped record by record."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) or data


SEGMENT = "origin string, number int, total long, page_id long, record_type string, refers_to long, digest string, block binary"
PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, complete boolean, payload binary"


def _number(headers: dict[str, str], name: str) -> int | None:
    return int(headers[name]) if name in headers else None


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = ["origin", "number", "total", "page_id", "record_type", "refers_to", "digest", "block"]
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for h, block in parse_records(_unzipped(content.as_py())):
                if h["warc-type"] in ("response", "revisit", "continuation"):
                    rows.append((h.get("warc-segment-origin-id", h["warc-record-id"]), _number(h, "warc-segment-number"),
                                 _number(h, "warc-segment-total-length"), _number(h, "page-id"), h["warc-type"],
                                 _number(h, "refers-to-page-id"), h.get("warc-payload-digest", "").removeprefix("sha1:"), block))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], fields)


def _page(page, kind, refers_to, digest, block: bytes, whole: bool) -> tuple:
    """Columns of ``PAGE`` for one reassembled response or one revisit."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(END)[1:])}
    if kind == "revisit":
        return page, int(headers.get(b"content-length", 0)), digest, kind, refers_to, True, None
    if not whole:
        return page, None, digest, kind, refers_to, False, None
    payload = from_chunks(body) if headers.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    found = payload_digest(payload)
    return page, len(payload), found, kind, refers_to, digest in ("", found), payload


def _page_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete", "payload"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.binary()]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 200
        if size > 8 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _page_batches(_page(*(x.as_py() for x in row), True) for batch in batches for row in zip(*batch.columns))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for cell in batch.column(0):
                parts = cell.as_py()
                head, block = parts[0], b"".join(p["block"] for p in parts)
                whole = [p["number"] for p in parts] == list(range(1, len(parts) + 1)) and parts[-1]["total"] == len(block)
                yield _page(head["page_id"], head["record_type"], head["refers_to"], head["digest"] or "", block, whole)

    yield from _page_batches(rows())


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files back, one row per response or revisit.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type``, ``refers_to``, ``complete`` and ``payload``.  Both payload
    figures of a revisit are those of the payload it repeats; its payload is
    null.  A response that lacks a segment, or whose length or digest is not
    the stated one, is not ``complete``.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_segments, SEGMENT)
    single = records.filter("number is null").select("page_id", "record_type", "refers_to", "digest", "block")
    parts = F.struct("number", "total", "page_id", "record_type", "refers_to", "digest", "block")
    joined = records.filter("number is not null").groupBy("origin").agg(F.sort_array(F.collect_list(parts)).alias("parts"))
    return single.mapInArrow(_single, PAGE).union(joined.select("parts").mapInArrow(_joined, PAGE))
