"""Raw batch files packed by landing day.

Every run lands a few small files, and after months a replay spends its time on
opening them.  The archive keeps the same batches in few large files per landing
day: one row per record, plus one header row per batch (``record_index`` null)
with its metadata, so that empty batches are kept too.  Rows lie in the order of
batch and position, so a replay of one batch reads only its part of a file.

A day is packed again only when its content has changed.  New files are compared
with the batches before readers switch to them (see ``SnapshotTable``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.parsing import RAW_FIELDS
from ticketlake.operators.batches import META_FIELDS, landing_day
from ticketlake.operators.snapshots import SnapshotTable

ROWS_PER_FILE = 1_000_000
#: Records of one batch that always stay in one file.
ROWS_PER_RUN = 10_000
BATCH_COLUMNS = ("batch_key", "array_name", *META_FIELDS)
CONTENT = (*BATCH_COLUMNS, "record_index", *RAW_FIELDS)


class ArchiveMismatch(RuntimeError):
    """The packed files do not hold what the batches hold; they were not published."""


def archive_rows(batches: DataFrame, records: DataFrame) -> DataFrame:
    """One header row per batch and one row per record, with their landing day.

    Records whose batch has no metadata row get a header without metadata.
    """
    unknown = records.select("batch_key").distinct().join(batches.select("batch_key"), "batch_key", "left_anti")
    headers = batches.select(*BATCH_COLUMNS).unionByName(unknown, allowMissingColumns=True)
    rows = headers.unionByName(records.select("batch_key", "record_index", *RAW_FIELDS), allowMissingColumns=True)
    return rows.select(landing_day().alias("landed_on"), *CONTENT)


def day_digests(rows: DataFrame) -> dict[str, list]:
    """{landing day: [rows, sum of row hashes]}; one entry per calendar day."""
    digest = F.sum(F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in CONTENT]).cast("decimal(38,0)"))
    days = rows.groupBy("landed_on").agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest")).collect()
    return {str(day["landed_on"]): [day["rows"], str(day["digest"])] for day in days}


def pack_history(archive: SnapshotTable, batches: DataFrame, records: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Pack the days whose batches differ from the archive; returns those days.

    Days that the input does not mention stay as they are.
    """
    rows = archive_rows(batches, records)
    found = day_digests(rows)
    known = (archive.current() or {"properties": {"days": {}}})["properties"]["days"]
    changed = sorted(day for day, digest in found.items() if known.get(day) != digest)
    if not changed and archive.current() is not None:
        return []
    wanted = rows.where(F.coalesce(F.col("landed_on").cast("string"), F.lit("None")).isin(changed))
    sizes = records.groupBy(landing_day().alias("landed_on")).agg(F.count(F.lit(1)).alias("_records"))
    files = F.ceil(F.coalesce("_records", F.lit(1)) / rows_per_file)
    run = F.xxhash64("batch_key", F.floor(F.coalesce("record_index", F.lit(0)) / ROWS_PER_RUN))
    placed = (
        wanted.join(F.broadcast(sizes), wanted["landed_on"].eqNullSafe(sizes["landed_on"]), "left")  # a row per calendar day
        .select(wanted["landed_on"], F.pmod(run, files).cast("int").alias("part"), *CONTENT)
        .repartition("landed_on", "part")
        .sortWithinPartitions("landed_on", "part", "batch_key", "record_index")
    )

    def check(written: DataFrame) -> None:
        packed = day_digests(written)
        wrong = [day for day in changed if packed.get(day) != found[day]]
        if wrong:
            raise ArchiveMismatch(f"packed files differ from the batches of {', '.join(wrong)}")

    archive.commit(
        placed,
        partition_by=["landed_on", "part"],
        replacing=[None if day == "None" else day for day in changed],
        properties={"days": known | {day: found[day] for day in changed}},
        check=check,
    )
    return changed


def replay(archive: SnapshotTable, batch_keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(batches, records) as they were packed; all of them, or those with the given keys."""
    rows = archive.read()
    if batch_keys is not None:
        days = [r[0] for r in rows.sparkSession.createDataFrame([(k,) for k in batch_keys], "batch_key string").select(
            landing_day()
        ).distinct().collect()]
        on_day = F.col("landed_on").isin([day for day in days if day is not None]) | (F.col("landed_on").isNull() & F.lit(None in days))
        rows = rows.where(on_day & F.col("batch_key").isin(batch_keys))
    header = F.col("record_index").isNull()
    return rows.where(header).select(*BATCH_COLUMNS), rows.where(~header).select(*RAW_FIELDS, "batch_key", "record_index")


def archive_days(archive: SnapshotTable) -> DataFrame:
    """(landed_on, batches, rows, archive_files) of every day in the archive."""
    rows = archive.read().withColumn("_file", F.input_file_name())
    return rows.groupBy("landed_on").agg(
        F.count_distinct("batch_key").alias("batches"),
        F.count("record_index").alias("rows"),
        F.count_distinct("_file").alias("archive_files"),
    )
