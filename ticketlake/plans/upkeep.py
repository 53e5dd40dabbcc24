"""Jobs that keep the warehouse table tidy and complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.parsing import RAW_FIELDS
from ticketlake.operators import upkeep
from ticketlake.operators.api import completed_scan_elements
from ticketlake.operators.fact import CREATED_MONTH
from ticketlake.operators.snapshots import SnapshotTable
from ticketlake.plans._sql import ts
from ticketlake.plans.api import REST_FULL_SCAN_SQL
from ticketlake.session import new_work_dir, prepare
from ticketlake.sources.tables import API_PAGES, FACT_INCIDENTS, read_table


def tidy_gold(fact: DataFrame, table: SnapshotTable) -> DataFrame:
    """Commit one row per incident, laid out by creation month; return what was cleared."""
    settled = upkeep.settled_rows(fact).hint("rebalance", CREATED_MONTH)
    table.commit(settled, label="tidied", partition_by=[CREATED_MONTH])
    table.expire()
    return upkeep.load_leftovers(fact, table.read())


def gold_table_maintenance(spark: SparkSession, base: str) -> DataFrame:
    """Clear copies and superseded versions left in the warehouse table by re-run loads."""
    prepare(spark)
    table = SnapshotTable(spark, new_work_dir(spark, "gold_tidied"))
    return tidy_gold(read_table(spark, base, FACT_INCIDENTS), table)


def reconcile(pages: DataFrame, fact: DataFrame, root: str) -> DataFrame:
    """Write ``root``/repair, Silver rows that a warehouse load can merge; return every status."""
    spark = pages.sparkSession
    compared = upkeep.compare_with_source(completed_scan_elements(pages, incremental=False), fact)
    compared.write.parquet(f"{root}/compared")
    stored = spark.read.schema(compared.schema).parquet(f"{root}/compared")
    stored.where(F.col("status") != "current").select(*RAW_FIELDS).write.parquet(f"{root}/repair")
    return stored.select(
        "sys_id", F.col("sys_updated_on").alias("source_updated_at"), "warehouse_updated_at", "status"
    )


def full_scan_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Incidents that full scans returned and the warehouse table misses or holds stale."""
    prepare(spark)
    pages, fact = read_table(spark, base, API_PAGES), read_table(spark, base, FACT_INCIDENTS)
    return reconcile(pages, fact, new_work_dir(spark, "reconciliation"))


# Reference SQL (DuckDB) for the jobs above.

GOLD_TABLE_MAINTENANCE_SQL = """WITH f AS (SELECT *, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS m FROM fact_incidents),
n AS (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC NULLS LAST,
  created_at DESC NULLS LAST) AS rn FROM f),
b AS (SELECT m, count(*) AS before, count(*) FILTER (WHERE rn = 1) AS after FROM n GROUP BY 1),
d AS (SELECT m, count(*) AS sets FROM (SELECT DISTINCT * FROM f) x GROUP BY 1)
SELECT b.m AS created_month, CAST(before AS BIGINT) AS rows_before, CAST(before - sets AS BIGINT) AS exact_copies,
  CAST(sets - after AS BIGINT) AS superseded, CAST(after AS BIGINT) AS rows_after
FROM b JOIN d ON b.m IS NOT DISTINCT FROM d.m"""
FULL_SCAN_RECONCILIATION_SQL = f"""WITH scanned AS ({REST_FULL_SCAN_SQL}),
s AS (SELECT sys_id, max({ts("sys_updated_on")}) AS source_updated_at FROM scanned
  WHERE trim(sys_id, ' ') <> '' GROUP BY 1),
w AS (SELECT incident_id, max(updated_at AT TIME ZONE 'UTC') AS warehouse_updated_at FROM fact_incidents GROUP BY 1)
SELECT s.sys_id, source_updated_at, warehouse_updated_at,
  CASE WHEN incident_id IS NULL THEN 'missing'
    WHEN source_updated_at > warehouse_updated_at OR (source_updated_at IS NOT NULL AND warehouse_updated_at IS NULL)
    THEN 'stale' ELSE 'current' END AS status
FROM s LEFT JOIN w ON w.incident_id = s.sys_id"""
