"""Pipeline jobs: raw versions -> Silver -> Gold, with the quality gate.

Jobs that the pipeline runs for real (``bronze_to_silver``, ``gold_merge_load``,
``quarantine_bad_records``) write their result to a fresh folder under the
shared checkpoint folder and return the table as written.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import clean
from ticketlake.operators.batches import source_of
from ticketlake.operators import fact as fact_ops
from ticketlake.operators import quality
from ticketlake.operators import report as rep
from ticketlake.operators.fact_table import FactTable
from ticketlake.plans._sql import NUMBER_SHAPE, SILVER_CTE, gold_cte, kpi_select, ts
from ticketlake.session import new_work_dir, prepare
from ticketlake.sources.tables import CODE_LABELS, FACT_INCIDENTS, INCIDENT_RECORDS, read_table

log = logging.getLogger(__name__)
AS_OF = datetime(2024, 7, 1)
# What stops a warehouse load: any broken key, or times or codes that are unusable
# in over half of the rows, as after a change of format at the source.
LOAD_THRESHOLDS = {
    "key_present": 0,
    "key_unique": 0,
    "created_present": 0.5,
    "updated_present": 0.5,
    "created_not_after_updated": 0.5,
    "state_known": 0.5,
    "priority_known": 0.5,
}


def _records(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, INCIDENT_RECORDS)


# Silver fields the headline figures and the quality rules read.
FIGURE_FIELDS = ("state", "priority", "sys_created_on")


def silver_rows(spark: SparkSession, base: str, columns=None) -> DataFrame:
    """Silver as a lazy DataFrame (no write), optionally narrowed."""
    return clean.bronze_to_silver(_records(spark, base), columns=columns)


def fact_rows(spark: SparkSession, base: str, as_of: datetime = AS_OF, columns=None) -> DataFrame:
    """Gold rows built from the landed versions (no write)."""
    labels = read_table(spark, base, CODE_LABELS)
    return fact_ops.build_fact(silver_rows(spark, base, columns), as_of, labels)


def bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Clean, deduplicate and write Silver partitioned by update date."""
    silver = silver_rows(spark, base)
    target = new_work_dir(spark, "silver")
    count = clean.write_silver(silver, target, mode="errorifexists")
    log.info("wrote %d Silver rows to %s", count, target)
    written = spark.read.schema(silver.schema).parquet(target)
    return written.select(*clean.SILVER_COLUMNS)


def gold_fact_build(spark: SparkSession, base: str) -> DataFrame:
    return fact_rows(spark, base)


def raw_to_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures straight from the landed raw versions."""
    return rep.headline_kpis(fact_rows(spark, base, columns=FIGURE_FIELDS))


def kpis_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures per source instance, from the raw landed versions.

    Each incident counts under the source of its newest landed version.
    """
    silver = silver_rows(spark, base, columns=FIGURE_FIELDS).withColumn("source", source_of())
    labels = read_table(spark, base, CODE_LABELS)
    return rep.kpis_by(fact_ops.build_fact(silver, AS_OF, labels, keep=("source",)), "source")


def silver_quality_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_report(silver_rows(spark, base, columns=FIGURE_FIELDS))


def silver_partition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per (year, month, day) partition of Silver, unknown dates included."""
    return silver_rows(spark, base, columns=()).groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows")
    )


def quarantine_bad_records(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantine table and return it; all rows with a key go on to Silver."""
    return split_bad_records(spark, _records(spark, base), new_work_dir(spark, "quarantine"))


def split_bad_records(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Write what is unusable to ``root``/quarantine and the cleaned rest to ``root``/silver."""
    quality.quarantine_reasons(records).write.parquet(f"{root}/quarantine")
    passing = clean.bronze_to_silver(quality.rows_passing_to_cleaning(records))
    count = clean.write_silver(passing, f"{root}/silver", mode="errorifexists")
    log.info("wrote %d Silver rows beside the quarantine in %s", count, root)
    return spark.read.parquet(f"{root}/quarantine")


def load_gold(
    spark: SparkSession,
    table: FactTable,
    start: DataFrame | None,
    silver: DataFrame,
    code_labels: DataFrame,
    as_of: datetime,
    thresholds=LOAD_THRESHOLDS,
) -> int:
    """Gate Silver, upsert its fact rows into ``table`` and commit a snapshot.

    The first load merges into ``start``.  The table is laid out by creation
    month: a load writes only the months it touches, and dated reports read
    only the months they cover.

    Silver is persisted (memory, spilling to disk) across the gate and the
    load so the raw versions are cleaned once; a lost executor only means
    recomputing its share from the lineage.
    """
    silver = silver.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quality.enforce_quality(quality.quality_report(silver), thresholds)
        return table.load(fact_ops.build_fact(silver, as_of, code_labels), as_of, start)
    finally:
        silver.unpersist()


def gold_merge_load(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the latest changes into the fact table as a new snapshot."""
    records = _records(spark, base)
    silver = clean.bronze_to_silver(records)
    current = read_table(spark, base, FACT_INCIDENTS)
    labels = read_table(spark, base, CODE_LABELS)
    table = FactTable(spark, new_work_dir(spark, "gold"))
    load_gold(spark, table, current, silver, labels, AS_OF)
    return table.read().select(*fact_ops.FACT_COLUMNS)


def gold_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    current = read_table(spark, base, FACT_INCIDENTS)
    return fact_ops.snapshot_diff(current, fact_rows(spark, base), AS_OF)


# Reference SQL (DuckDB) for the jobs above.

BRONZE_TO_SILVER_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"
GOLD_FACT_BUILD_SQL = f"WITH {gold_cte()} SELECT * FROM gold"
RAW_TO_KPIS_SQL = f"WITH {gold_cte()} " + kpi_select("gold WHERE created_at IS NOT NULL")
SILVER_PARTITION_COUNTS_SQL = f"""WITH {SILVER_CTE}
SELECT year, month, day, CAST(count(*) AS BIGINT) AS rows FROM silver GROUP BY 1, 2, 3"""
SILVER_QUALITY_CHECK_SQL = f"""WITH {SILVER_CTE}, k AS (SELECT sys_id, count(*) OVER (PARTITION BY sys_id) AS n, * EXCLUDE (sys_id) FROM silver),
t AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE sys_id IS NULL) AS key_present,
  coalesce(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END), 0) AS key_unique,
  count(*) FILTER (WHERE sys_created_on IS NULL) AS created_present,
  count(*) FILTER (WHERE sys_updated_on IS NULL) AS updated_present,
  count(*) FILTER (WHERE sys_created_on > sys_updated_on) AS created_not_after_updated,
  count(*) FILTER (WHERE state IS NULL OR state NOT IN (1, 2, 3, 7)) AS state_known,
  count(*) FILTER (WHERE priority IS NULL OR priority NOT IN (1, 2, 3, 4, 5)) AS priority_known
  FROM k)
SELECT rule, CAST(failed AS BIGINT) AS failed, CAST(total AS BIGINT) AS total FROM t
UNPIVOT (failed FOR rule IN (key_present, key_unique, created_present, updated_present,
  created_not_after_updated, state_known, priority_known))"""


def _quarantine_sql() -> str:
    parts = [
        "SELECT batch_key, record_index, 'blank_key' AS reason, sys_id AS raw_value FROM incident_records "
        "WHERE sys_id IS NULL OR trim(sys_id, ' ') = ''"
    ]
    for f in ("state", "priority", "urgency", "impact"):
        parts.append(
            f"SELECT batch_key, record_index, 'bad_{f}', {f} FROM incident_records "
            f"WHERE trim({f}, ' ') <> '' AND NOT regexp_full_match(trim({f}, ' '), '{NUMBER_SHAPE}')"
        )
    for f, reason in (("sys_created_on", "bad_created"), ("sys_updated_on", "bad_updated")):
        parts.append(
            f"SELECT batch_key, record_index, '{reason}', {f} FROM incident_records "
            f"WHERE trim({f}, ' ') <> '' AND ({ts(f)}) IS NULL"
        )
    return "\nUNION ALL ".join(parts)


QUARANTINE_BAD_RECORDS_SQL = _quarantine_sql()
GOLD_SNAPSHOT_DIFF_SQL = f"""WITH {gold_cte()}, c AS (
  SELECT incident_id, updated_at AT TIME ZONE 'UTC' AS updated_at, 0 AS src FROM fact_incidents
  UNION ALL SELECT incident_id, updated_at, 1 FROM gold),
r AS (SELECT incident_id, src, bool_or(src = 0) OVER (PARTITION BY incident_id) AS had_current,
        row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC NULLS LAST, src DESC) AS rn
      FROM c)
SELECT incident_id, CASE WHEN NOT had_current THEN 'inserted' WHEN src = 1 THEN 'updated'
  ELSE 'unchanged' END AS change FROM r WHERE rn = 1"""
_FACT_REST = (
    "incident_number", "short_description", "state", "state_label", "priority", "priority_label",
    "urgency", "impact", "category", "subcategory", "created_at", "incident_age_days",
)
GOLD_MERGE_LOAD_SQL = f"""WITH {gold_cte()}, c AS (
  SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at),
    0 AS src FROM fact_incidents
  UNION ALL SELECT *, 1 FROM gold),
r AS (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC NULLS LAST, src DESC,
  {", ".join(f"{c} DESC NULLS LAST" for c in _FACT_REST)}) AS rn FROM c)
SELECT * EXCLUDE (rn, src) REPLACE (CAST(floor((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(created_at))
  / 86400000000.0) AS INTEGER) AS incident_age_days) FROM r WHERE rn = 1"""
KPIS_BY_SOURCE_SQL = f"""WITH {SILVER_CTE},
l AS (SELECT split_part(s.batch_key, '/', 2) AS source, coalesce(sl.label, 'Unknown') AS state_label,
  coalesce(pl.label, 'Unknown') AS priority_label, s.sys_created_on AS created_at,
  CAST(floor((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(s.sys_created_on)) / 86400000000.0) AS INTEGER)
    AS incident_age_days
  FROM silver s
  LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE code_set = 'state') sl ON sl.code = s.state
  LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE code_set = 'priority') pl ON pl.code = s.priority)
""" + kpi_select("l WHERE created_at IS NOT NULL AND source IS NOT NULL GROUP BY source").replace(
    "SELECT ", "SELECT source, ", 1
)
