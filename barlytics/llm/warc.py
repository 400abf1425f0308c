"""Write web pages as WARC archives and read them back.

Every record is a gzip member of its own.  Archives are written through
Spark's text sink, so its commit protocol and any store it knows apply.  The
reader goes through an archive once, inflates it piece by piece, frames
records by their content length and checks every payload's digest.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.session import new_work_dir

LEAST_SHARED = 100  # bytes from which equal payloads are stored once
RECORDS_PER_FILE = 2_000
READ_SIZE = 1 << 16
DATE = "1970-01-01T00:00:00Z"  # of records whose fetch time is unknown
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SALTS = 16
_RECORD = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"


def _identifier(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(identifier: str | None) -> int | None:
    number = (identifier or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_member(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the HTTP head and leaves out the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _identifier(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _identifier(refers_to), "WARC-Profile": PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def read_members(archive: io.BufferedIOBase) -> Iterator[io.BytesIO]:
    """The inflated gzip members of an archive, read in small pieces; a member cut short is an error."""
    left = archive.read(READ_SIZE)
    while left:
        inflate, record = zlib.decompressobj(wbits=31), io.BytesIO()
        while not inflate.eof:
            if not left:
                raise ValueError("the archive ends inside a record")
            record.write(inflate.decompress(left))
            left = inflate.unused_data if inflate.eof else archive.read(READ_SIZE)
        left = left or archive.read(READ_SIZE)
        record.seek(0)
        yield record


def _fields(stream: io.BytesIO) -> dict[str, str]:
    stream.readline()
    pairs = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in pairs)}


def read_archive(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive in order; raises ValueError where a length or digest does not hold."""
    for stream in read_members(archive):
        fields = _fields(stream)
        if not fields:  # an empty member closes a very large record
            continue
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        if stream.read() != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']} has another length than it says")
        size, payload = int(_fields(block)["content-length"]), block.read()
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"the payload of record {fields['warc-record-id']} does not match its digest")
        yield {
            "page_id": _page(fields["warc-record-id"]), "url": fields["warc-target-uri"], "record_type": fields["warc-type"],
            "payload_bytes": size, "payload_digest": digest, "refers_to": _page(fields.get("warc-refers-to")),
            "payload": None if revisit else payload,
        }


def _with_first_pages(pages: DataFrame) -> DataFrame:
    """Payload, digest and, for later pages with an equal large payload, the first page that has it."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = rows.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).filter("pages > 1")
    # A payload may be very common, so its pages meet the first one in several places.
    spread = large.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int"))
    joined = salted.join(spread, ["digest", "salt"], "left")
    return joined.select("page_id", "url", "payload", "digest", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzip archives under ``path``.

    Of equal payloads of at least 100 bytes the smallest ``page_id`` keeps the
    payload and the others refer to it.  A null html is an empty payload.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                member = record_member(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"])
                # The text sink ends each value with a zero byte.  That is also how a member of up to 16 MB
                # ends (the high byte of its length); a longer one is followed by an empty member.
                found.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
            yield pa.record_batch([pa.array(found, pa.binary())], ["value"])

    records = _with_first_pages(pages).mapInArrow(members, "value binary")
    records.select(F.col("value").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``; revisits have a null ``payload``."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch["content"]:
                rows: list[dict] = []
                for record in read_archive(pa.BufferReader(content.as_buffer())):
                    rows.append(record)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, _RECORD)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared work folder and return the records read back."""
    path = new_work_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
