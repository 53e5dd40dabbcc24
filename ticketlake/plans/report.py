"""Report jobs over the warehouse fact table.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame.  ``REPORT_FILTERS`` and ``OPTION_SELECTIONS`` are the settings of
the example report view (spring 2024, non-closed states, three categories).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import fact as fact_ops
from ticketlake.operators import report as rep
from ticketlake.operators.ordering import with_position
from ticketlake.plans._sql import kpi_select
from ticketlake.session import prepare
from ticketlake.sources.tables import FACT_INCIDENTS, read_table

AS_OF = datetime(2024, 7, 1)
REPORT_FILTERS = rep.ReportFilters(
    start=date(2024, 3, 1),
    end=date(2024, 5, 31),
    states=("New", "In Progress", "On Hold", None),
    priorities=None,
    categories=("Network", "Software", "Unknown"),
)
OPTION_SELECTIONS = {"states": ("New", "Closed"), "priorities": ("Critical", "High")}


def _fact(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, FACT_INCIDENTS)


def dashboard_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures over the whole fact table (default date filter)."""
    return rep.headline_kpis(_fact(spark, base))


def filtered_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows left by the example report view's four filters."""
    return rep.apply_filters(_fact(spark, base), REPORT_FILTERS).select(*fact_ops.FACT_COLUMNS)


def filtered_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures of the example report view."""
    return rep.headline_kpis(_fact(spark, base), REPORT_FILTERS)


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return rep.monthly_trend(_fact(spark, base)).orderBy("month")


def state_distribution(spark: SparkSession, base: str) -> DataFrame:
    return rep.state_distribution(_fact(spark, base))


def priority_distribution(spark: SparkSession, base: str) -> DataFrame:
    return rep.priority_distribution(_fact(spark, base))


def category_distribution(spark: SparkSession, base: str) -> DataFrame:
    return rep.category_distribution(_fact(spark, base))


def aging_distribution(spark: SparkSession, base: str) -> DataFrame:
    return rep.aging_distribution(_fact(spark, base))


def kpis_by_category(spark: SparkSession, base: str) -> DataFrame:
    return rep.kpis_by(_fact(spark, base), "category")


def monthly_trend_by_priority(spark: SparkSession, base: str) -> DataFrame:
    return rep.monthly_trend_by(_fact(spark, base), "priority_label")


def state_priority_matrix(spark: SparkSession, base: str) -> DataFrame:
    return rep.state_priority_matrix(_fact(spark, base))


def open_aging_by_priority(spark: SparkSession, base: str) -> DataFrame:
    return rep.open_aging_by_priority(_fact(spark, base))


def date_bounds(spark: SparkSession, base: str) -> DataFrame:
    return rep.date_bounds(_fact(spark, base))


def filter_options(spark: SparkSession, base: str) -> DataFrame:
    return rep.filter_options(_fact(spark, base), **OPTION_SELECTIONS)


def gold_recent_first(spark: SparkSession, base: str) -> DataFrame:
    """The whole fact table, newest update first, with its 1-based position."""
    fact = _fact(spark, base).select(*fact_ops.FACT_COLUMNS)
    return with_position(fact, [F.desc_nulls_last("updated_at"), F.asc("incident_id")])


def incident_details(spark: SparkSession, base: str) -> DataFrame:
    """Detail list of the example report view, most recently updated first."""
    rows = rep.incident_details(_fact(spark, base), REPORT_FILTERS)
    ordered = with_position(rows, [F.desc_nulls_last("updated_at"), F.asc("incident_id")])
    return ordered.select("position", *[name for name, _ in rep.DETAIL_COLUMNS], "Created")


def incident_age_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Stored against recomputed age of every fact row at the report clock."""
    return fact_ops.age_refresh_report(_fact(spark, base), AS_OF)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

_DEFAULT = "(SELECT * FROM fact_incidents WHERE created_at IS NOT NULL)"
_VIEW = """(SELECT * FROM fact_incidents
  WHERE created_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'
    AND (state_label IN ('New', 'In Progress', 'On Hold') OR state_label IS NULL)
    AND category IN ('Network', 'Software', 'Unknown'))"""
_MONTH = "strftime(created_at AT TIME ZONE 'UTC', '%Y-%m')"

DASHBOARD_KPIS_SQL = kpi_select(_DEFAULT)
FILTERED_KPIS_SQL = kpi_select(_VIEW)
FILTERED_INCIDENTS_SQL = f"SELECT * FROM {_VIEW} f"
MONTHLY_TREND_SQL = f"""SELECT {_MONTH} AS month, CAST(count(*) AS BIGINT) AS incidents
FROM {_DEFAULT} f GROUP BY 1 ORDER BY 1"""
STATE_DISTRIBUTION_SQL = f"""SELECT state_label, incidents,
  CAST(incidents * 100.0 / sum(incidents) OVER () AS DOUBLE) AS share_pct,
  CAST(row_number() OVER (ORDER BY incidents DESC, state_label) AS INTEGER) AS sort_order
FROM (SELECT state_label, CAST(count(*) AS BIGINT) AS incidents FROM {_DEFAULT} f
      WHERE state_label IS NOT NULL GROUP BY 1) c"""
PRIORITY_DISTRIBUTION_SQL = f"""SELECT priority_label,
  CASE WHEN pos IS NOT NULL THEN priority_label END AS display_label, incidents,
  CAST(row_number() OVER (ORDER BY pos NULLS LAST, priority_label) AS INTEGER) AS sort_order
FROM (SELECT priority_label, CAST(count(*) AS BIGINT) AS incidents,
        CASE priority_label WHEN 'Planning' THEN 1 WHEN 'Low' THEN 2 WHEN 'Moderate' THEN 3
             WHEN 'High' THEN 4 WHEN 'Critical' THEN 5 END AS pos
      FROM {_DEFAULT} f WHERE priority_label IS NOT NULL GROUP BY 1) c"""
CATEGORY_DISTRIBUTION_SQL = f"""SELECT category, incidents,
  CAST(row_number() OVER (ORDER BY incidents DESC, category) AS INTEGER) AS sort_order
FROM (SELECT category, CAST(count(*) AS BIGINT) AS incidents FROM {_DEFAULT} f
      WHERE category IS NOT NULL GROUP BY 1) c"""
_BUCKETS = """(VALUES ('0-2 days', 1, 0, 2), ('3-7 days', 2, 2, 7), ('8-14 days', 3, 7, 14),
  ('15-30 days', 4, 14, 30), ('30+ days', 5, 30, 2147483647)) AS b(age_bucket, sort_order, lo, hi)"""
AGING_DISTRIBUTION_SQL = f"""SELECT b.age_bucket,
  CAST(count(f.incident_age_days) AS BIGINT) AS incidents, CAST(b.sort_order AS INTEGER) AS sort_order
FROM {_BUCKETS} LEFT JOIN {_DEFAULT} f ON f.incident_age_days > b.lo AND f.incident_age_days <= b.hi
GROUP BY b.age_bucket, b.sort_order ORDER BY b.sort_order"""
KPIS_BY_CATEGORY_SQL = (
    kpi_select(f"{_DEFAULT} f WHERE category IS NOT NULL GROUP BY category").replace(
        "SELECT ", "SELECT category, ", 1
    )
)
MONTHLY_TREND_BY_PRIORITY_SQL = f"""SELECT {_MONTH} AS month, priority_label,
  CAST(count(*) AS BIGINT) AS incidents
FROM {_DEFAULT} f WHERE priority_label IS NOT NULL GROUP BY 1, 2"""
STATE_PRIORITY_MATRIX_SQL = f"""SELECT state_label, priority_label, CAST(count(*) AS BIGINT) AS incidents
FROM {_DEFAULT} f GROUP BY 1, 2"""
OPEN_AGING_BY_PRIORITY_SQL = f"""WITH o AS (SELECT * FROM {_DEFAULT} f
  WHERE state_label IS DISTINCT FROM 'Closed' AND priority_label IS NOT NULL)
SELECT p.priority_label, b.age_bucket,
  CAST(count(o.incident_age_days) AS BIGINT) AS incidents, CAST(b.sort_order AS INTEGER) AS bucket_order
FROM (SELECT DISTINCT priority_label FROM o) p CROSS JOIN {_BUCKETS}
LEFT JOIN o ON o.priority_label = p.priority_label
  AND o.incident_age_days > b.lo AND o.incident_age_days <= b.hi
GROUP BY 1, 2, 4"""
DATE_BOUNDS_SQL = """SELECT CAST(min(created_at AT TIME ZONE 'UTC') AS DATE) AS first_created,
  CAST(max(created_at AT TIME ZONE 'UTC') AS DATE) AS last_created FROM fact_incidents"""
FILTER_OPTIONS_SQL = f"""SELECT DISTINCT 'state' AS facet, state_label AS value FROM {_DEFAULT} a
UNION SELECT DISTINCT 'priority', priority_label FROM {_DEFAULT} b WHERE state_label IN ('New', 'Closed')
UNION SELECT DISTINCT 'category', category FROM {_DEFAULT} c
  WHERE state_label IN ('New', 'Closed') AND priority_label IN ('Critical', 'High')"""
GOLD_RECENT_FIRST_SQL = """SELECT *, row_number() OVER (ORDER BY updated_at DESC NULLS LAST, incident_id)
  AS position FROM fact_incidents"""
INCIDENT_AGE_REFRESH_SQL = """SELECT incident_id, created_at, incident_age_days AS stored_age_days,
  CAST(floor((epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(created_at)) / 86400000000.0)
       AS INTEGER) AS incident_age_days,
  incident_age_days IS DISTINCT FROM CAST(floor((epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00')
       - epoch_us(created_at)) / 86400000000.0) AS INTEGER) AS age_changed
FROM fact_incidents"""
INCIDENT_DETAILS_SQL = f"""SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, incident_id) AS position,
  incident_number AS "ID", short_description AS "Description", state_label AS "State",
  priority_label AS "Priority", category AS "Category", urgency AS "Urgency", impact AS "Impact",
  incident_age_days AS "Age (days)", strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS "Created"
FROM {_VIEW} f"""
