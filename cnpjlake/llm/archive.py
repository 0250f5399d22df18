"""Web pages written to WARC archives and read back, with segmented records put together again.

Each page is one record whose block is an HTTP response in chunked transfer coding. Blocks longer than
a segment are split: the first record holds segment 1, continuation records name it as their origin
and carry their number, the last also the total length. Pages whose payload another page already has
are written as revisits of the page with the smallest id, without the payload.

Spark's text writer makes the files: a record ends in a line feed, which the writer adds, so the files
hold exactly the records' bytes, compressed with gzip, on any storage that Spark writes to, and a task
that is run again leaves no partial file. Readers take whole files; ``RECORDS_PER_FILE`` and the segment size bound them.

Defined results: a null html is an empty payload; a missing url is left out of the record and read
back as null; line breaks in urls are percent-encoded in the archive; a missing ``page_id`` is written
as none and never refers to others; repeated rows are records of their own; extra columns are dropped.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.executor_code import ship_by_value
from cnpjlake.llm.tables import read
from cnpjlake.workspace import fresh_run_folder

ship_by_value(__name__)

LEAST_SHARED_BYTES = 100
SEGMENT_BYTES = 65_536
CHUNK_CHARACTERS = 4_096
RECORDS_PER_FILE = 500
BATCH_CHARACTERS = 4_000_000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_GZIP = b"\x1f\x8b"
_LENGTH = re.compile(rb"\r\nContent-Length: *([0-9]+)\r\n", re.I)


def chunked(html: str) -> str:
    """The text in chunked transfer coding, with chunks that end between characters."""
    parts = [html[i:i + CHUNK_CHARACTERS] for i in range(0, len(html), CHUNK_CHARACTERS)]
    return "".join(f"{len(part.encode()):x}\r\n{part}\r\n" for part in parts) + "0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = end + 2
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")
        parts.append(body[at:at + size])
        at += size + 2


def _record(fields: dict[str, object], block: str) -> str:
    named = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{named}Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r"


def _segments(block: str) -> list[str]:
    """Parts of at most ``SEGMENT_BYTES``, cut between characters since Spark writes text."""
    raw, cuts = block.encode(), [0]
    while len(raw) - cuts[-1] > SEGMENT_BYTES:
        cut = cuts[-1] + SEGMENT_BYTES
        while raw[cut] & 0xC0 == 0x80:
            cut -= 1
        cuts.append(cut)
    return [raw[a:b].decode() for a, b in zip(cuts, cuts[1:] + [len(raw)])]


def page_records(record_id: str, page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None) -> list[str]:
    """The records of one page, each without its final line feed."""
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:uuid:{record_id}>",
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url and re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
              "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Page-ID": page_id, "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        block = f"{_HTTP.decode()}Content-Length: {len(html.encode())}\r\n\r\n"
        return [_record(fields | {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To-Page": refers_to}, block)]
    parts = _segments(f"{_HTTP.decode()}Transfer-Encoding: chunked\r\n\r\n{chunked(html)}")
    if len(parts) == 1:
        return [_record(fields, parts[0])]
    total = sum(len(part.encode()) for part in parts)
    records = [_record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        records.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{record_id}:{number}>", "WARC-Date": "1970-01-01T00:00:00Z",
                                "WARC-Segment-Origin-ID": fields["WARC-Record-ID"], "WARC-Segment-Number": number,
                                "WARC-Segment-Total-Length": total if number == len(parts) else None}, part))
    return records


def _page_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    whole = lambda x: None if pd.isna(x) else int(x)
    for batch in batches:
        records, size = [], 0
        for row in batch.itertuples(index=False):
            records += page_records(row.record_id, whole(row.page_id), row.url, row.html, row.digest, whole(row.refers_to))
            size += len(row.html)
            if size >= BATCH_CHARACTERS:
                yield pd.DataFrame({"value": records})
                records, size = [], 0
        if records:
            yield pd.DataFrame({"value": records})


def write_pages(pages: DataFrame, folder: str) -> None:
    """Write ``page_id, url, html`` as WARC files to a new folder."""
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    large = F.octet_length("html") >= LEAST_SHARED_BYTES
    first = (known.where(large & F.col("page_id").isNotNull()).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
             .where("first < last").drop("last"))
    rows = (known.join(first, "digest", "left")
            .select(F.expr("uuid()").alias("record_id"), F.col("page_id").cast("string"), "url", "html", "digest",
                    F.when(F.col("page_id") != F.col("first"), F.col("first")).cast("string").alias("refers_to")))
    (rows.mapInPandas(_page_records, T.StructType([T.StructField("value", T.StringType())]))
     .write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("lineSep", "\n").text(folder, compression="gzip"))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of a WARC file, compressed or not."""
    data, at = gzip.decompress(data) if data.startswith(_GZIP) else data, 0
    while at < len(data):
        if not data.startswith(b"WARC/", at):
            raise ValueError(f"no record at byte {at}")
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        start = end + 4
        stop = start + int(fields["content-length"])
        if data[stop:stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} does not end where its length says")
        yield fields, data[start:stop]
        at = stop + 4


_SEGMENT = T.StructType([T.StructField(name, T.StringType()) for name in ("origin", "type", "page_id", "url", "digest", "refers_to")]
                        + [T.StructField(name, T.LongType()) for name in ("number", "total")] + [T.StructField("block", T.BinaryType())])


def _read_records(batches: Iterator[pd.DataFrame], segmented: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, block in parse_records(content):
                if segmented != ("warc-segment-number" in fields):
                    continue
                url = fields.get("warc-target-uri")
                rows.append((fields.get("warc-segment-origin-id", fields["warc-record-id"]), fields["warc-type"], fields.get("warc-page-id"),
                             None if url is None else unquote_to_bytes(url).decode(), fields.get("warc-payload-digest", "")[7:], fields.get("warc-refers-to-page"),
                             int(fields.get("warc-segment-number", 0)), int(fields.get("warc-segment-total-length", 0)), block))
            yield pd.DataFrame(rows, columns=_SEGMENT.names)


_PAYLOAD = T.StructType([T.StructField("bytes", T.LongType()), T.StructField("digest", T.StringType()), T.StructField("html", T.StringType())])


def payload_of(kind: str, block: bytes, digest: str) -> tuple[int, str, str | None]:
    """Length, digest and text of a record's payload; a revisit knows only the first two."""
    end = block.index(b"\r\n\r\n") + 4
    if kind == "revisit":
        return int(_LENGTH.search(block[:end])[1]), digest, None
    payload = dechunked(block[end:])
    if hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("the payload does not match its digest")
    return len(payload), digest, payload.decode()


@F.pandas_udf(_PAYLOAD)
def _payload(kinds: pd.Series, blocks: pd.Series, digests: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(payload_of, kinds, blocks, digests)), columns=_PAYLOAD.names)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of all WARC files in a folder: ``page_id, url, record_type, refers_to, bytes, digest, html``.

    Only segments are shuffled: they are grouped by the record they belong to, and a group is one page. A
    page with missing segments or another total length than stated is an error.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    complete = files.mapInPandas(lambda batches: _read_records(batches, False), _SEGMENT)
    segments = files.mapInPandas(lambda batches: _read_records(batches, True), _SEGMENT)
    parts = (segments.groupBy("origin").agg(
        F.max_by(F.struct("type", "page_id", "url", "digest", "refers_to"), F.when(F.col("type") != "continuation", 1)).alias("r"),
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total")))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda whole, part: F.concat(whole, part["block"]))
    checked = (F.when(F.octet_length("block") == F.col("total"), F.col("block"))
               .otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), F.col("origin"))).cast("binary")))
    reassembled = parts.withColumn("block", joined).select("r.*", checked.alias("block"))
    return (complete.select(reassembled.columns).unionByName(reassembled)
            .select(F.col("page_id").cast("long").alias("page_id"), "url", F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"),
                    _payload("type", "block", "digest").alias("p")).select("page_id", "url", "record_type", "refers_to", "p.*"))


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and tell what each page became."""
    folder = fresh_run_folder(spark, "warc")
    write_pages(read(spark, root, "pages"), folder)
    return read_pages(spark, folder).select("page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
