"""Web archives (WARC): writing pages as records and reading them back whole.

Pages are written as HTTP responses with chunked bodies.  A payload that equals one of another page is
stored once; the other pages become revisit records.  A long record is segmented: the rest follows in
continuation records.  The reader groups continuations by the record they continue, orders them by segment
number, verifies the total length and decodes the chunked transfer framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioscope import session
from bioscope.llm.tables import table

#: Bytes of a record's block before it continues in the next segment.
SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13
#: Records per archive file.
FILE_RECORDS = 20_000
#: Bytes of blocks that a reading task passes on at a time.
_BATCH_BYTES = 1 << 23

_RECORD = "record_id string, page_id long, type string, digest string, origin string, segment int, total long, block binary"
_RECORD_TYPE = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("type", pa.string()), ("digest", pa.string()),
                          ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload in a chunked body; ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)  # a chunk size may carry extensions
        if not size:
            return b"".join(parts)
        part = body[end + 2:end + 2 + size]
        at = end + 4 + size
        if len(part) < size or body[at - 2:at] != b"\r\n":
            raise ValueError("chunk is cut short")
        parts.append(part)


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """One record without the two line ends that close it."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return ("\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]) + "\r\n\r\n").encode() + block


def page_records(page_id: int | None, url: str | None, html: str | None, revisit: bool, segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page: a response with its continuations, or a revisit without payload."""
    payload = (html or "").encode()
    name = f"<urn:uuid:{uuid.uuid4()}>"
    about = {"WARC-Target-URI": " ".join((url or "").split()) or None, "Page-ID": page_id}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    own = {"WARC-Record-ID": name, **about, "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if revisit:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record({"WARC-Type": "revisit", **own, "WARC-Profile": profile}, head)]
    block = head + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        return [_record({"WARC-Type": "response", **own}, block)]
    records = [_record({"WARC-Type": "response", **own, "WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        records.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", **about,
                                "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, part))
    return records


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``page_id, url, html`` as compressed archives into the new folder ``path``.

    Of pages with equal payloads the one with the smallest ``page_id`` is the response and the others
    revisit it; repeated rows of that page are responses too.  A NULL html is an empty payload.
    """
    keyed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    first = keyed.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    marked = keyed.join(first, "sha1").select("page_id", "url", "html", (~F.col("page_id").eqNullSafe(F.col("first_id"))).alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = zip(*[column.to_pylist() for column in batch.slice(at, 500).columns])
                yield pa.RecordBatch.from_arrays([pa.array([r for row in rows for r in page_records(*row, segment_bytes)], pa.binary())], ["record"])

    # Every line of the text writer is a record, and its line end is what closes a record.
    records = marked.mapInArrow(write, "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, in order."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue  # line ends between records
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        number = lambda name, headers=headers: int(headers[name]) if headers.get(name) else None
        yield {
            "record_id": headers.get("warc-record-id"), "page_id": number("page-id"), "type": headers.get("warc-type"),
            "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "origin": headers.get("warc-segment-origin-id"), "segment": number("warc-segment-number"),
            "total": number("warc-segment-total-length"), "block": archive.read(number("content-length") or 0),
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, segments apart."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse(gzip.open(io.BytesIO(content.as_py()))):
                    rows.append(record)
                    size += len(record["block"])
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_TYPE)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_TYPE)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _RECORD)


def payload_of(numbers: list[int], parts: list[bytes], total: int | None) -> tuple[bytes | None, str | None]:
    """The payload of a record from its segments in order, or what is wrong with it."""
    block = b"".join(parts)
    if numbers != list(range(1, len(numbers) + 1)):
        return None, "segments are missing or repeated"
    if len(parts) > 1 and total != len(block):
        return None, "total length differs"
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body, None
    try:
        return unchunked(body), None
    except ValueError as error:
        return None, f"chunked framing: {error}"


def reassembled(records: DataFrame) -> DataFrame:
    """``page_id, payload, digest, fault`` of every response, its segments put together.

    A response whose segments, total length or framing don't agree keeps its row, with a NULL payload
    and the ``fault``.  Continuations without their first segment are such rows too.
    """
    part = F.struct(F.coalesce("segment", F.lit(1)).alias("segment"), "block")
    columns = ["page_id", "digest", "total"]
    whole = records.where("type = 'response' and segment is null").select(*columns, F.array(part).alias("parts"))
    # A group is one record, so it is as large as one page.
    cut = records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record")).agg(
        F.max("page_id").alias("page_id"), F.max("digest").alias("digest"), F.max("total").alias("total"),
        F.sort_array(F.collect_list(part)).alias("parts")).select(*columns, "parts")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [payload_of([p["segment"] for p in parts], [p["block"] for p in parts], total)
                     for total, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            payloads = [f[0] for f in found]
            made = [pa.array(payloads, pa.binary()), pa.array([None if p is None else digest(p) for p in payloads], pa.string()),
                    pa.array([f[1] for f in found], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], ["page_id", "labelled", "payload", "digest", "fault"])

    rows = whole.unionByName(cut).mapInArrow(join, "page_id long, labelled string, payload binary, digest string, fault string")
    differs = F.when(F.col("digest") != F.col("labelled"), F.lit("payload digest differs"))
    return rows.select("page_id", "payload", "digest", F.coalesce("fault", differs).alias("fault"))


def read_pages(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, fault`` of every archived page.

    A revisit gets the length of the response with its payload digest, and that page as ``refers_to``.
    """
    responses = reassembled(records).select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                            F.col("digest").alias("payload_digest"), "fault")
    originals = responses.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("payload_bytes").alias("payload_bytes"))
    revisits = records.where("type = 'revisit'").select("page_id", F.col("digest").alias("payload_digest")).join(originals, "payload_digest", "left")
    lost = F.when(F.col("refers_to").isNull(), F.lit("no response has this payload"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "fault"]
    return responses.withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("long")}).select(columns).unionByName(
        revisits.withColumns({"record_type": F.lit("revisit"), "fault": lost}).select(columns))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages and read the archives back, to verify that nothing is lost on the way."""
    path = session.new_run_path(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_pages(read_records(spark, path))
