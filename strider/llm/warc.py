"""Web archives without repeated payloads.

Headers are shuffled by payload digest.  Of the records with one digest, the
newest keeps the payload as a response, and the others become revisit records
that refer to it.  Archives are written with fresh headers through Spark's own
writer, which commits each task's files once.  Reading back parses records by
their content length and joins revisits to the response they refer to.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.common import read_table
from strider.session import job_dir

SMALLEST_SHARED = 1000  # bytes; a revisit of a smaller payload would save nothing
RECORDS_PER_FILE = 5_000  # archives are read back whole, so they stay small
_END = "\r\n\r\n"


def _one_line(value: str):
    """A header value without control characters, so that a field can't add header lines."""
    return F.regexp_replace(F.coalesce(value, F.lit("")), r"[\x00-\x20\x7F]+", "%20")


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Add payload_bytes, payload_digest, record_type and refers_to to ``pages`` (page_id, url, html).

    Of equal payloads of SMALLEST_SHARED bytes or more, the largest page_id is
    the response.  Rows that repeat this id are responses too.  A null html is
    an empty payload; a row without page_id is always a response.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha1(F.col("html").cast("binary"))})
    originals = pages.where(F.col("payload_bytes") >= SMALLEST_SHARED).groupBy("payload_digest").agg(F.max("page_id").alias("original"))
    revisit = F.col("original") != F.col("page_id")
    return pages.join(originals, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_bytes", "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.when(revisit, F.col("original")).alias("refers_to"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write resolved records as compressed WARC 1.1 files under ``path``, which must not exist."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit(_END)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    identity = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    fields = [
        ("WARC-Type", F.col("record_type")), ("WARC-Record-ID", identity("page_id")), ("WARC-Target-URI", _one_line("url")),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("WARC-Refers-To", F.when(revisit, identity("refers_to"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length("block").cast("string")),
    ]
    lines = [F.concat(F.lit(f"\r\n{name}: "), value) for name, value in fields]
    record = F.concat_ws("", F.lit("WARC/1.1"), *lines, F.lit(_END), F.col("block"))
    records.withColumn("block", block).select(record.alias("value")).write.option("lineSep", _END).option(
        "compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(data: memoryview):
    """Headers and payload of each record of an uncompressed archive."""
    raw, at = bytes(data), 0
    while at < len(raw):
        start = raw.index(b"\r\n\r\n", at) + 4
        lines = raw[at : start - 4].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        end = start + int(fields["Content-Length"])
        yield fields, raw[raw.index(b"\r\n\r\n", start) + 4 : end]
        at = end + 4


def _records(batches):
    import gzip

    number = lambda text: int(text[len("<urn:page:") : -1]) if text and text != "<urn:page:>" else None
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for fields, payload in parse_archive(memoryview(gzip.decompress(content.as_buffer()))):
                revisit = fields["WARC-Type"] == "revisit"
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
                rows.append({
                    "page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                    "refers_to": number(fields.get("WARC-Refers-To")), "payload_digest": digest, "payload": None if revisit else payload,
                })
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                ("payload_digest", pa.string()), ("payload", pa.binary())]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives that :func:`write_archives` wrote: page_id, url, record_type, refers_to, payload_digest, payload.

    A revisit's payload is null.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(
        _records, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives, read these back, and describe each page's record."""
    path = f"{job_dir(spark, 'archives')}/warc"
    write_archives(resolve_revisits(read_table(spark, tables_dir, "pages")), path)
    records = read_archives(spark, path).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload", "url")
    originals = records.where("record_type = 'response'").groupBy("page_id", "payload_digest").agg(F.max("payload_bytes").alias("original_bytes"))
    originals = originals.withColumnsRenamed({"page_id": "refers_to"})
    return records.join(originals, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
