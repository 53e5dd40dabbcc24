"""Audits of raw batch files and of the rows they landed.

A batch is one raw JSON file written by an ingestion run.  ``bronze_batches``
describes each file (its key and envelope metadata); ``incident_records``
holds the rows of every file.  These operators check files against their own
metadata and against their rows, measure re-delivery, profile raw fields, and
find rows that an incremental read would have missed.

All per-batch figures are grouped aggregates keyed by ``batch_key`` (partial
aggregation before the shuffle); joins between batch-level tables and the row
table are left to adaptive execution, which broadcasts the batch side only
when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.parsing import (
    CODE_FIELDS,
    RAW_FIELDS,
    TIME_FIELDS,
    code_is_valid,
    is_blank,
    parse_time,
)
from ticketlake.operators.ordering import previous_in_order

LATE_MARGIN_SECONDS = 300
META_FIELDS = ("source", "entity", "ingestion_timestamp", "batch_id", "record_count")


def source_of(batch_key: str | Column = "batch_key") -> Column:
    """Second '/'-segment of a batch key: the source instance (``deskNN``)."""
    c = F.col(batch_key) if isinstance(batch_key, str) else batch_key
    return F.substring_index(F.substring_index(c, "/", 2), "/", -1)


def folder_of(batch_key: str | Column = "batch_key") -> Column:
    """Everything before the file name: keys of one folder are contiguous in order."""
    c = F.col(batch_key) if isinstance(batch_key, str) else batch_key
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def landing_day(batch_key: str | Column = "batch_key") -> Column:
    """Date of the year, month and day folders in a batch key; null without a valid one."""
    c = F.col(batch_key) if isinstance(batch_key, str) else batch_key
    folders = F.regexp_extract(c, r"year=(\d{4})/month=(\d{2})/day=(\d{2})", 0)
    return F.to_date(F.try_to_timestamp(folders, F.lit("'year='yyyy'/month='MM'/day='dd")))


def ingestion_time(c: str | Column = "ingestion_timestamp") -> Column:
    """ISO 8601 ingestion time (with offset) as a timestamp; null when unreadable."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("timestamp")


def batch_key_audit(batches: DataFrame) -> DataFrame:
    """Does each file's key and batch id agree with its metadata?"""
    ts = ingestion_time()
    expected = F.concat(
        F.lit("bronze/"), F.col("source"), F.lit("/"), F.col("entity"),
        F.lit("/year="), F.date_format(ts, "yyyy"),
        F.lit("/month="), F.date_format(ts, "MM"),
        F.lit("/day="), F.date_format(ts, "dd"),
        F.lit("/batch_"), F.col("batch_id"), F.lit(".json"),
    )
    return batches.where(F.col("ingestion_timestamp").isNotNull()).select(
        "batch_key",
        expected.alias("expected_key"),
        F.col("batch_key").eqNullSafe(expected).alias("key_ok"),
        F.col("batch_id").eqNullSafe(F.date_format(ts, "yyyyMMdd'T'HHmmss")).alias("batch_id_ok"),
    )


def rows_per_batch(records: DataFrame) -> DataFrame:
    """(batch_key, rows, high_water_mark) over the landed rows.

    The high-water mark compares parsed times, so junk text never wins.
    """
    return records.groupBy("batch_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(parse_time("sys_updated_on")).alias("high_water_mark"),
    )


def batch_high_water_marks(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Rows and high-water mark of every batch file, empty files included."""
    per = rows_per_batch(records)
    return batches.select("batch_key").join(per, "batch_key", "left").select(
        "batch_key", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "high_water_mark"
    )


def layer_row_counts(batches: DataFrame, records: DataFrame, silver: DataFrame) -> DataFrame:
    """Declared, landed and surviving rows per batch file."""
    landed = records.groupBy("batch_key").agg(F.count(F.lit(1)).alias("landed_rows"))
    kept = silver.groupBy("batch_key").agg(F.count(F.lit(1)).alias("silver_rows"))
    return (
        batches.select("batch_key", F.col("record_count").alias("declared_count"))
        .join(landed, "batch_key", "left")
        .join(kept, "batch_key", "left")
        .select(
            "batch_key",
            "declared_count",
            F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
            F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        )
    )


def batch_manifest_check(batches: DataFrame, records: DataFrame) -> DataFrame:
    """One row per (file, problem): no metadata, count mismatch, empty array."""
    landed = records.groupBy("batch_key").agg(F.count(F.lit(1)).alias("landed_rows"))
    joined = batches.join(landed, "batch_key", "left").withColumn(
        "landed_rows", F.coalesce("landed_rows", F.lit(0)).cast("bigint")
    )
    no_meta = F.lit(True)
    for f in META_FIELDS:
        no_meta = no_meta & F.col(f).isNull()
    declared = F.col("record_count")
    problems = F.array(
        F.when(no_meta, F.lit("no_metadata")),
        F.when(declared.isNotNull() & (declared != F.col("landed_rows")), F.lit("count_mismatch")),
        F.when(F.col("landed_rows") == 0, F.lit("empty")),
    )
    return (
        joined.select("batch_key", declared.alias("declared_count"), "landed_rows", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
        .select("batch_key", "problem", "declared_count", "landed_rows")
    )


def previous_batches(batches: DataFrame) -> DataFrame:
    """(batch_key, previous_batch_key) within each source, in key order.

    Keys of one source sort by landing time.  The lag is chunked by folder
    (one folder per source and day), so a source with most of the files is
    still spread over many tasks.
    """
    keyed = batches.select("batch_key", source_of().alias("_source"))
    prev = previous_in_order(keyed, "_source", ["batch_key"], ["batch_key"], folder_of())
    return prev.select("batch_key", F.col("prev_batch_key").alias("previous_batch_key"))


def late_arrivals(batches: DataFrame, records: DataFrame, margin_seconds: int = LATE_MARGIN_SECONDS) -> DataFrame:
    """Rows more than ``margin_seconds`` behind the previous batch's high-water mark."""
    marks = rows_per_batch(records).select(
        F.col("batch_key").alias("previous_batch_key"), F.col("high_water_mark").alias("previous_high_water_mark")
    )
    prev = previous_batches(batches).join(marks, "previous_batch_key").where(
        F.col("previous_high_water_mark").isNotNull()
    )
    rows = records.select(
        "batch_key", "record_index", "sys_id", parse_time("sys_updated_on").alias("updated_at")
    ).where(F.col("updated_at").isNotNull())
    behind = F.unix_seconds("previous_high_water_mark") - F.unix_seconds("updated_at")
    return (
        rows.join(prev.select("batch_key", "previous_high_water_mark"), "batch_key")
        .withColumn("behind_seconds", behind)
        .where(F.col("behind_seconds") > margin_seconds)
        .select("batch_key", "record_index", "sys_id", "updated_at", "previous_high_water_mark", "behind_seconds")
    )


def redelivered_records(records: DataFrame) -> DataFrame:
    """Rows per batch and how many repeat a version landed earlier.

    A version is the 11 raw fields (null equals null).  Each version's first
    landing is its least (batch_key, record_index); every other row of it is
    a repeat.  Copies of one version are reduced map-side before the shuffle.
    """
    first = records.groupBy(*RAW_FIELDS).agg(F.min(F.struct("batch_key", "record_index")).alias("_first"))
    firsts = first.groupBy(F.col("_first.batch_key").alias("batch_key")).agg(F.count(F.lit(1)).alias("_firsts"))
    rows = records.groupBy("batch_key").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(firsts, "batch_key", "left").select(
        "batch_key", "rows", (F.col("rows") - F.coalesce("_firsts", F.lit(0))).cast("bigint").alias("repeated_rows")
    )


def raw_field_profile(records: DataFrame) -> DataFrame:
    """Per (batch, raw field): rows, nulls, blanks and unparseable values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in RAW_FIELDS:
        c = F.col(f)
        filled = c.isNotNull() & ~is_blank(c)
        if f in CODE_FIELDS:
            bad = filled & ~code_is_valid(c)
        elif f in TIME_FIELDS:
            bad = filled & parse_time(c).isNull()
        else:
            bad = F.lit(False)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__null"),
            F.count_if(c.isNotNull() & is_blank(c)).alias(f"{f}__blank"),
            F.count_if(bad).alias(f"{f}__bad"),
        ]
    per_batch = records.groupBy("batch_key").agg(*aggs)
    fields = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}__null").alias("null_values"),
                F.col(f"{f}__blank").alias("blank_values"),
                F.col(f"{f}__bad").alias("unparseable"),
            )
            for f in RAW_FIELDS
        ]
    )
    return per_batch.select("batch_key", F.col("_rows").alias("rows"), F.inline(fields)).select(
        "batch_key", "field", "rows", "null_values", "blank_values", "unparseable"
    )
