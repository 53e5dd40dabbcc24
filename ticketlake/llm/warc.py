"""WARC archives of web pages: write them, read them, and join each capture's records."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.tables import join_groups, read, stored
from ticketlake.session import new_work_dir

PAGES_PER_FILE = 500
#: Pages of so many bytes get an archive of their own, so an archive of many pages stays under 64 MB.
LONG_PAGE = 128 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
    "declared_digest string, block_digest string, block_bytes long, block binary"
)
_CRLF = "\r\n"


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes: five hex digits make four symbols."""
    digest = F.sha1(text.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, number: Column, date: str, headers: list[tuple[str, Column]], block: Column) -> Column:
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind)]
    lines += [F.concat(F.lit("WARC-Record-ID: "), number), F.lit(f"WARC-Date: {date}")]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]  # a null header is left out
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(_CRLF, *lines), F.lit(_CRLF * 2), block)


def _name(kind: str, page: Column) -> Column:
    return F.concat(F.lit(f"<urn:page:{kind}:"), page.cast("string"), F.lit(">"))


def _page_of(name: Column) -> Column:
    return F.regexp_extract(name, r":(-?\d+)>$", 1).try_cast("long")


def write_archives(
    pages: DataFrame, path: str, least_bytes: int = 0, pages_per_file: int = PAGES_PER_FILE, captured_at: datetime | None = None
) -> None:
    """Write a request, a response or revisit, and a metadata record for every page.

    ``pages`` has page_id, url and html; a null html is an empty payload, and
    rows that repeat a page_id are kept as captures of their own.  Of pages
    with equal payloads of at least ``least_bytes`` the one with the largest
    page_id is the response; the others are revisits that name it and carry no
    payload.  An archive is plain text in UTF-8 whose records end in two line
    breaks, so Spark's text writer makes the files, compressed by gzip; each
    holds ``pages_per_file`` captures at most, or one long page.  Records are
    dated ``captured_at``, by default the time of this call.
    """
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", base32_sha1(F.col("html")))
    keep = F.octet_length("html") >= least_bytes
    kept = rows.select("digest", "page_id", keep.alias("_equal")).where("_equal").groupBy("digest")
    equal = kept.agg(F.max("page_id").alias("latest"), F.count("*").alias("size")).where("size > 1")
    rows = join_groups(rows, stored(equal, "equal-pages"), ["digest"], "size", "page_id")
    revisit = F.coalesce(keep & (F.col("page_id") != F.col("latest")), F.lit(False))
    page, uri = F.coalesce(F.col("page_id").cast("string"), F.lit("")), ("WARC-Target-URI", F.col("url"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF * 2}"),
                    F.when(revisit, "").otherwise(F.col("html")))
    get = F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{_CRLF * 2}"))
    about = F.concat(F.lit("payload-bytes: "), F.octet_length("html").cast("string"), F.lit(_CRLF))
    capture = ("WARC-Concurrent-To", _name("capture", page))
    records = F.array(
        _record("request", _name("request", page), date, [capture, uri, ("Content-Type", F.lit("application/http; msgtype=request"))], get),
        _record(
            F.when(revisit, "revisit").otherwise("response"), _name("capture", page), date,
            [uri, ("Content-Type", F.lit("application/http; msgtype=response")),
             ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
             ("WARC-Refers-To", F.when(revisit, _name("capture", F.col("latest")))),
             ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE)))],
            http,
        ),
        _record("metadata", _name("metadata", page), date, [capture, uri, ("Content-Type", F.lit("application/warc-fields"))], about),
    )
    long = F.octet_length("html") >= LONG_PAGE
    for some, captures_per_file in ((~long, pages_per_file), (long, 1)):
        lines = rows.where(some).select(F.explode(records).alias("value")).write.mode("append").option("lineSep", _CRLF * 2)
        lines.option("compression", "gzip").option("maxRecordsPerFile", 3 * captures_per_file).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives under ``path``.

    ``block`` is the record's content without its HTTP head, and
    ``block_digest`` the SHA-1 of those bytes in base32; ``declared_digest``
    is what the record's header says of the payload.  A file that ends inside
    a record is an error.
    """
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_records, RECORDS)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    kinds = [kinds[c.split()[1]] for c in RECORDS.split(", ")]
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            archive = content.as_py()
            rows = list(parse(gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive, path.as_py()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)


def parse(archive: bytes, path: str = "archive") -> Iterator[tuple]:
    """The records of one archive, found by their content lengths."""
    at = 0
    while at < len(archive):
        head = archive.find(b"\r\n\r\n", at)
        lines = archive[at:head].decode().split(_CRLF) if head >= 0 else [""]
        headers = dict(line.split(": ", 1) for line in lines[1:])
        end = head + 4 + int(headers.get("Content-Length", -1))
        if not lines[0].startswith("WARC/") or archive[end : end + 4] != b"\r\n\r\n":
            raise ValueError(f"{path}: no whole record at byte {at}")
        block = archive[head + 4 : end]
        if headers.get("Content-Type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
        declared = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
        yield (headers["WARC-Record-ID"], headers["WARC-Type"], headers.get("WARC-Concurrent-To"),
               headers.get("WARC-Refers-To"), headers.get("WARC-Target-URI"), declared, digest, len(block), block)
        at = end + 4


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, request and metadata.

    Requests and metadata name their response in concurrent_to; one row for
    each kind and response is picked (smallest record_id) before the join, so
    repeats add no rows.  A capture without a request or metadata has null
    there; requests and metadata whose response is missing are left out.
    """
    fields = ["record_id", "type", "refers_to", "target_uri", "declared_digest", "block_digest", "block_bytes", "block"]
    main = records.where(F.col("type").isin("response", "revisit"))
    partner = F.struct("record_id", "target_uri", "block")
    partners = (
        records.where(F.col("type").isin("request", "metadata"))
        .groupBy(F.col("concurrent_to").alias("_of"))
        .agg(*[F.min(F.when(F.col("type") == kind, partner)).alias(kind) for kind in ("request", "metadata")])
    )
    response = F.struct(*fields).alias("response")
    joined = main.join(partners, main["record_id"] == partners["_of"], "left")
    return joined.select("record_id", response, "request", "metadata")


def page_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and tell what each capture holds."""
    path = new_work_dir(spark, "warc")
    write_archives(read(spark, base_dir, "pages"), path)
    response = F.col("response")
    stated = F.regexp_extract(F.col("metadata.block").cast("string"), r"payload-bytes: (\d+)", 1).cast("long")
    revisit = response["type"] == "revisit"
    return captures(read_archives(spark, path)).select(
        _page_of(F.col("record_id")).alias("page_id"),
        F.when(revisit, stated).otherwise(response["block_bytes"]).cast("long").alias("payload_bytes"),
        F.when(revisit, response["declared_digest"]).otherwise(response["block_digest"]).alias("payload_digest"),
        response["type"].alias("record_type"),
        _page_of(response["refers_to"]).alias("refers_to"),
    )
