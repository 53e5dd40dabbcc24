"""Raw ("bronze") batch files: JSON envelopes, one per file.

An envelope is ``{"_metadata": {...}, "records": [row, ...]}`` (current files)
or ``{"result": [row, ...]}`` (older raw page dumps, usually without
metadata).  Each file sits at its key,
``bronze/<source>/<entity>/year=YYYY/month=MM/day=DD/batch_<batch_id>.json``,
dated by ingestion.

Writing: Spark builds each envelope's JSON text (``to_json`` keeps null
fields), and the ``raw_batches`` data source lands every file exactly at its
key.  Tasks write in parallel into a folder that no reader looks at; the files
get their names only after all tasks have succeeded, so a run that fails
half-way leaves nothing behind.

Reading: the files are read under a declared schema with ``FAILFAST``, so a
malformed file stops the read instead of silently becoming nulls; the array
is chosen per envelope, and an envelope with neither array is rejected.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ticketlake.functions.parsing import RAW_FIELDS
from ticketlake.sources.files import filesystem, qualified

META_FIELDS = ("source", "entity", "ingestion_timestamp", "batch_id", "record_count")
RAW_STRUCT = "struct<" + ",".join(f"{f}:string" for f in RAW_FIELDS) + ">"
METADATA_STRUCT = (
    "struct<source:string,entity:string,ingestion_timestamp:string,batch_id:string,record_count:bigint>"
)
ENVELOPE_SCHEMA = f"_metadata {METADATA_STRUCT}, records array<{RAW_STRUCT}>, result array<{RAW_STRUCT}>"
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def batch_stamp(at: Column, source: Column, entity: Column, suffix: Column | None = None) -> Column:
    """Envelope metadata and key of a batch landed at ``at`` (a UTC timestamp).

    Returns a struct of ``batch_id`` (``yyyyMMdd'T'HHmmss``, plus ``suffix``
    when a run writes several files), ``ingestion_timestamp`` (ISO 8601 with
    microseconds and ``+00:00``) and ``batch_key`` under the ingestion-date
    folder.
    """
    batch_id = F.date_format(at, "yyyyMMdd'T'HHmmss")
    if suffix is not None:
        batch_id = F.concat(batch_id, suffix)
    key = F.concat(
        F.lit("bronze/"), source, F.lit("/"), entity,
        F.lit("/year="), F.date_format(at, "yyyy"),
        F.lit("/month="), F.date_format(at, "MM"),
        F.lit("/day="), F.date_format(at, "dd"),
        F.lit("/batch_"), batch_id, F.lit(".json"),
    )
    iso = F.concat(F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    return F.struct(batch_id.alias("batch_id"), iso.alias("ingestion_timestamp"), key.alias("batch_key"))


def envelope_json(rows: Column, metadata: Column, array_name: Column) -> Column:
    """JSON text of one envelope; metadata is left out when it is null."""
    def doc(name: str, with_meta: bool) -> Column:
        parts = [metadata.alias("_metadata")] if with_meta else []
        return F.to_json(F.struct(*parts, rows.alias(name)), _JSON_OPTIONS)

    has_meta = metadata.isNotNull()
    return (
        F.when((array_name == "result") & has_meta, doc("result", True))
        .when(array_name == "result", doc("result", False))
        .when(has_meta, doc("records", True))
        .otherwise(doc("records", False))
    )


def metadata_struct(df_cols=META_FIELDS) -> Column:
    """``_metadata`` struct from the batch columns, null when all are null."""
    present = F.lit(False)
    for f in df_cols:
        present = present | F.col(f).isNotNull()
    return F.when(present, F.struct(*[F.col(f).cast("bigint" if f == "record_count" else "string").alias(f) for f in df_cols]))


def envelopes_from_tables(batches: DataFrame, records: DataFrame) -> DataFrame:
    """(batch_key, body) for every batch row, its rows in record_index order.

    One envelope is one file, so its rows are gathered per batch; a batch is
    bounded by what one ingestion run returned.
    """
    per_batch = records.groupBy("batch_key").agg(
        F.array_sort(F.collect_list(F.struct("record_index", *RAW_FIELDS))).alias("_rows")
    )
    ordered = F.transform("_rows", lambda r: F.struct(*[r[f].alias(f) for f in RAW_FIELDS]))
    rows = F.coalesce(ordered, F.array().cast(f"array<{RAW_STRUCT}>"))
    joined = batches.join(per_batch, "batch_key", "left")
    return joined.select("batch_key", envelope_json(rows, metadata_struct(), F.col("array_name")).alias("body"))


@dataclass
class Landed(WriterCommitMessage):
    """What one task wrote: (key, file, row for the manifest) of each file."""

    files: list[tuple[str, str, tuple]]


class RawBatchWriter(DataSourceArrowWriter):
    """Writes (batch_key, body, ...) rows as files under ``root`` that appear together."""

    def __init__(self, root: str, run: str, schema: StructType):
        self.root, self.run, self.schema = root, run, schema

    def _place(self):
        fs, base = filesystem(self.root)
        base = base.rstrip("/")
        return fs, base, f"{base}/_landing/{self.run}"

    def write(self, iterator):
        fs, _, staged = self._place()
        fs.create_dir(staged, recursive=True)
        files = []
        for batch in iterator:
            for row in batch.to_pylist():
                key, data = row.pop("batch_key"), row.pop("body").encode("utf-8")
                part = f"{staged}/{uuid.uuid4().hex}"
                with fs.open_output_stream(part) as out:
                    out.write(data)
                files.append((key, part, (key, len(data), *row.values())))
        return Landed(files)

    def commit(self, messages):
        """Name all files, then list them in the run's manifest."""
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import to_arrow_schema

        fs, base, staged = self._place()
        files = [file for message in messages for file in message.files]
        for folder in {f"{base}/{key}".rsplit("/", 1)[0] for key, _, _ in files}:
            fs.create_dir(folder, recursive=True)
        for key, part, _ in files:
            if fs.get_file_info(f"{base}/{key}").is_file:  # a repeated run; put back if this one fails
                fs.move(f"{base}/{key}", f"{part}.before")
            fs.move(part, f"{base}/{key}")
        schema = to_arrow_schema(manifest_schema(self.schema))
        columns = zip(*[row for _, _, row in files], strict=True) if files else [()] * len(schema)
        fs.create_dir(f"{base}/_landed", recursive=True)
        manifest = pa.table([pa.array(values, f.type) for values, f in zip(columns, schema, strict=True)], schema=schema)
        pq.write_table(manifest, f"{base}/_landed/{self.run}.parquet", filesystem=fs)
        if files:
            fs.delete_dir(staged)

    def abort(self, messages):
        """Take back whatever this run has written."""
        fs, base, staged = self._place()
        for key, part, _ in (file for message in messages if message for file in message.files):
            if not fs.get_file_info(part).is_file and fs.get_file_info(f"{base}/{key}").is_file:
                fs.delete_file(f"{base}/{key}")
            if fs.get_file_info(f"{part}.before").is_file:
                fs.move(f"{part}.before", f"{base}/{key}")
        if fs.get_file_info(staged).type.name == "Directory":
            fs.delete_dir(staged)


class RawBatchSink(DataSource):
    """``df.write.format("raw_batches")``; see ``write_files``."""

    @classmethod
    def name(cls):
        return "raw_batches"

    def writer(self, schema, overwrite):
        return RawBatchWriter(self.options["path"], self.options["run"], schema)


def manifest_schema(files: StructType) -> StructType:
    kept = [field for field in files if field.name not in ("batch_key", "body")]
    return StructType([StructField("batch_key", StringType()), StructField("bytes", LongType()), *kept])


def write_files(files: DataFrame, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Write each (batch_key, body) row as the UTF-8 file ``root/batch_key``, all or none.

    Returns the run's manifest: (batch_key, bytes) and the columns named in
    ``keep`` for every file written.  A run that repeats a key replaces its file.
    """
    spark = files.sparkSession
    spark.dataSource.register(RawBatchSink)
    root, run = qualified(spark, root), uuid.uuid4().hex
    rows = files.select("batch_key", "body", *keep)
    rows.write.format("raw_batches").mode("append").option("run", run).save(root)
    return spark.read.schema(manifest_schema(rows.schema)).parquet(f"{unquote(root)}/_landed/{run}.parquet")


def read_envelopes(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    """Envelopes under ``root`` (one row per file) with their ``batch_key``."""
    reader = spark.readStream if stream else spark.read
    df = (
        reader.schema(ENVELOPE_SCHEMA)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .json(f"{root.rstrip('/')}/bronze")
    )
    return with_batch_key(df, root)


def read_envelopes_at(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Envelopes of the listed batch keys only."""
    paths = [f"{root.rstrip('/')}/{k}" for k in keys]
    df = spark.read.schema(ENVELOPE_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(paths)
    return with_batch_key(df, root)


def with_batch_key(df: DataFrame, root: str) -> DataFrame:
    """Add the key of the file that each row came from: its path below ``root``."""
    path = df.metadataColumn("_metadata").getField("file_path")  # percent-encoded, as is the root
    folder = urlparse(qualified(df.sparkSession, root)).path.rstrip("/")
    key = F.regexp_extract(path, r"\Q" + folder + r"\E/(bronze/.*)$", 1)
    return df.select("*", F.url_decode(F.replace(key, F.lit("+"), F.lit("%2B"))).alias("batch_key"))


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per array element, array chosen per envelope.

    ``records`` is used when present, else ``result``; an envelope with
    neither fails the job.  Empty arrays give no rows.
    """
    arr = (
        F.when(F.col("records").isNotNull(), F.col("records"))
        .when(F.col("result").isNotNull(), F.col("result"))
        .otherwise(F.raise_error(F.concat(F.lit("envelope without records or result: "), F.col("batch_key"))))
    )
    exploded = envelopes.select("batch_key", "_metadata", F.posexplode(arr).alias("record_index", "r"))
    return exploded.select(
        *[F.col(f"r.{f}").alias(f) for f in RAW_FIELDS],
        "batch_key",
        F.col("record_index").cast("int").alias("record_index"),
        *[F.col(f"_metadata.{f}").alias(f) for f in META_FIELDS],
    )
