"""Figures of the operational incident report, computed on the fact table.

The report filters the fact table (creation date range, state, priority,
category) and then shows five headline figures and several breakdowns.  The
rules below keep the report's exact meaning:

* Counts are of rows, not distinct incidents.
* "Open" is any state label other than exactly ``Closed``; a missing label
  counts as open.  "Critical open" is open and exactly ``Critical``.
* Rows without a creation time are out of every figure by default (the date
  filter is on with the table's full range).
* A filter selection of ``None`` means "no predicate"; an empty selection keeps
  nothing; ``None`` inside a selection matches missing values.
* Breakdowns leave out rows whose grouping label is missing.

Every breakdown is one grouped aggregate.  Orderings are returned as an
explicit ``sort_order`` column; windows used for ranks or shares run on the
grouped rows, whose number is bounded by the distinct labels, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.derived import AGE_BUCKETS, age_bucket, month_of
from ticketlake.operators.fact import CREATED_MONTH

CLOSED = "Closed"
CRITICAL = "Critical"
ON_HOLD = "On Hold"
# Priority labels from most to least severe; the report lists them reversed.
PRIORITY_LABELS = ("Critical", "High", "Moderate", "Low", "Planning")


@dataclass(frozen=True)
class ReportFilters:
    """The report's four filters.

    ``start``/``end`` are inclusive dates of ``created_at`` (UTC).  With
    ``require_created`` rows lacking a creation time are dropped even when no
    range is given, as the report's default range does.
    """

    start: date | None = None
    end: date | None = None
    states: tuple | None = None
    priorities: tuple | None = None
    categories: tuple | None = None
    require_created: bool = True


DEFAULT_FILTERS = ReportFilters()


def member_of(c: str | Column, values) -> Column:
    """Selection predicate: None = all rows, () = none, None in values = nulls."""
    c = F.col(c) if isinstance(c, str) else c
    if values is None:
        return F.lit(True)
    present = [v for v in values if v is not None]
    cond = c.isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | c.isNull()
    return cond


def _ts(d: date) -> Column:
    return F.lit(d.strftime("%Y-%m-%d 00:00:00")).cast("timestamp")


def date_predicate(filters: ReportFilters) -> Column:
    cond = F.lit(True)
    if filters.require_created or filters.start or filters.end:
        cond = F.col("created_at").isNotNull()
    if filters.start is not None:
        cond = cond & (F.col("created_at") >= _ts(filters.start))
    if filters.end is not None:
        cond = cond & (F.col("created_at") < _ts(filters.end + timedelta(days=1)))
    return cond


def covered_months(fact: DataFrame, filters: ReportFilters) -> Column:
    """Limits a table laid out by creation month to the months of the date range."""
    cond = F.lit(True)
    if CREATED_MONTH in fact.columns:
        if filters.start is not None:
            cond = cond & (F.col(CREATED_MONTH) >= filters.start.year * 100 + filters.start.month)
        if filters.end is not None:
            cond = cond & (F.col(CREATED_MONTH) <= filters.end.year * 100 + filters.end.month)
    return cond


def apply_filters(fact: DataFrame, filters: ReportFilters = DEFAULT_FILTERS) -> DataFrame:
    """Rows passing all four filters; the date bound reaches the Parquet scan."""
    return fact.where(
        covered_months(fact, filters)
        & date_predicate(filters)
        & member_of("state_label", filters.states)
        & member_of("priority_label", filters.priorities)
        & member_of("category", filters.categories)
    )


def is_open() -> Column:
    return ~F.col("state_label").eqNullSafe(CLOSED)


def kpi_flags() -> dict[str, Column]:
    """Which rows each of the four counting headline figures counts."""
    return {
        "total_incidents": F.lit(True),
        "open_incidents": is_open(),
        "critical_open": is_open() & (F.col("priority_label") == CRITICAL),
        "on_hold": F.col("state_label") == ON_HOLD,
    }


def kpi_counts() -> list[Column]:
    """The four counting headline figures (additive across row sets)."""
    return [F.count_if(flag).alias(name) for name, flag in kpi_flags().items()]


def kpi_columns() -> list[Column]:
    """The five headline figures as aggregate expressions."""
    total, open_, critical, on_hold = kpi_counts()
    mean_age = F.avg("incident_age_days").cast("double").alias("avg_age_days")
    return [total, open_, critical, mean_age, on_hold]


def headline_kpis(fact: DataFrame, filters: ReportFilters = DEFAULT_FILTERS) -> DataFrame:
    """One row: total, open, critical open, mean age, on hold."""
    return apply_filters(fact, filters).agg(*kpi_columns())


def kpis_by(fact: DataFrame, column: str, filters: ReportFilters = DEFAULT_FILTERS) -> DataFrame:
    """The headline figures per non-null value of ``column``."""
    rows = apply_filters(fact, filters).where(F.col(column).isNotNull())
    return rows.groupBy(column).agg(*kpi_columns())


def monthly_trend(fact: DataFrame, filters: ReportFilters = DEFAULT_FILTERS) -> DataFrame:
    """Rows per creation month ``yyyy-MM``; empty months are absent."""
    rows = apply_filters(fact, filters)
    return rows.groupBy(month_of("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def monthly_trend_by(fact: DataFrame, column: str, filters: ReportFilters = DEFAULT_FILTERS) -> DataFrame:
    """Rows per (creation month, non-null ``column``)."""
    rows = apply_filters(fact, filters).where(F.col(column).isNotNull())
    return rows.groupBy(month_of("created_at").alias("month"), column).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def _counts(fact: DataFrame, column: str, filters: ReportFilters) -> DataFrame:
    rows = apply_filters(fact, filters).where(F.col(column).isNotNull())
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("incidents"))


def frequency_order(column: str) -> Window:
    """Largest group first, ties by label (code point order)."""
    return Window.orderBy(F.desc("incidents"), F.asc(column))


def state_distribution(fact: DataFrame, filters: ReportFilters = DEFAULT_FILTERS) -> DataFrame:
    """Count, percentage share and rank per state label."""
    counts = _counts(fact, "state_label", filters)
    total = F.sum("incidents").over(Window.partitionBy())
    return counts.select(
        "state_label",
        "incidents",
        (F.col("incidents") * 100.0 / total).alias("share_pct"),
        F.row_number().over(frequency_order("state_label")).cast("int").alias("sort_order"),
    )


def category_distribution(fact: DataFrame, filters: ReportFilters = DEFAULT_FILTERS) -> DataFrame:
    """Count and rank per category (exact text)."""
    counts = _counts(fact, "category", filters)
    return counts.select(
        "category",
        "incidents",
        F.row_number().over(frequency_order("category")).cast("int").alias("sort_order"),
    )


def priority_distribution(
    fact: DataFrame, filters: ReportFilters = DEFAULT_FILTERS, labels=PRIORITY_LABELS
) -> DataFrame:
    """Count per observed priority label, least severe first.

    Labels outside ``labels`` get no display name and sort last, by text.
    """
    counts = _counts(fact, "priority_label", filters)
    listed = F.array(*[F.lit(x) for x in reversed(labels)])
    position = F.nullif(F.array_position(listed, F.col("priority_label")), F.lit(0))
    order = Window.orderBy(F.asc_nulls_last(position), F.asc("priority_label"))
    return counts.select(
        "priority_label",
        F.when(position.isNotNull(), F.col("priority_label")).alias("display_label"),
        "incidents",
        F.row_number().over(order).cast("int").alias("sort_order"),
    )


def _bucket_counts(buckets, include_zero: bool) -> list[Column]:
    b = age_bucket("incident_age_days", buckets, include_zero)
    return [F.count_if(b == label).alias(f"_bucket{i}") for i, (label, _, _) in enumerate(buckets)]


def _bucket_rows(buckets, order_name: str) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(label).alias("age_bucket"),
                    F.col(f"_bucket{i}").alias("incidents"),
                    F.lit(i + 1).alias(order_name),
                )
                for i, (label, _, _) in enumerate(buckets)
            ]
        )
    )


def aging_distribution(
    fact: DataFrame,
    filters: ReportFilters = DEFAULT_FILTERS,
    buckets=AGE_BUCKETS,
    include_zero: bool = False,
) -> DataFrame:
    """Rows per age bucket: always every bucket, zeros included, in age order.

    One aggregate with a conditional count per bucket, unpivoted into rows, so
    empty buckets need no join against a bucket list.
    """
    counts = apply_filters(fact, filters).agg(*_bucket_counts(buckets, include_zero))
    return counts.select(_bucket_rows(buckets, "sort_order"))


def open_aging_by_priority(
    fact: DataFrame,
    filters: ReportFilters = DEFAULT_FILTERS,
    buckets=AGE_BUCKETS,
    include_zero: bool = False,
) -> DataFrame:
    """Open rows per (priority label, age bucket), every bucket for every label."""
    rows = apply_filters(fact, filters).where(is_open() & F.col("priority_label").isNotNull())
    counts = rows.groupBy("priority_label").agg(*_bucket_counts(buckets, include_zero))
    return counts.select("priority_label", _bucket_rows(buckets, "bucket_order")).select(
        "priority_label", "age_bucket", "incidents", "bucket_order"
    )


def state_priority_matrix(fact: DataFrame, filters: ReportFilters = DEFAULT_FILTERS) -> DataFrame:
    """Rows per (state label, priority label); a missing label is its own value."""
    return (
        apply_filters(fact, filters)
        .groupBy("state_label", "priority_label")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def date_bounds(fact: DataFrame) -> DataFrame:
    """First and last creation date (UTC) before any filter."""
    return fact.agg(
        F.to_date(F.min("created_at")).alias("first_created"),
        F.to_date(F.max("created_at")).alias("last_created"),
    )


def filter_options(
    fact: DataFrame,
    states=None,
    priorities=None,
    filters: ReportFilters = DEFAULT_FILTERS,
) -> DataFrame:
    """Cascading filter choices as (facet, value) rows.

    States come from the date-filtered rows, priorities from those rows in the
    selected states, categories from those also in the selected priorities.
    One scan: each row offers up to three (facet, value) pairs, and a distinct
    (partially aggregated before the shuffle) removes repeats.
    """
    rows = apply_filters(fact, ReportFilters(filters.start, filters.end, require_created=filters.require_created))
    in_state = member_of("state_label", states)
    in_priority = in_state & member_of("priority_label", priorities)
    offers = F.array(
        F.struct(F.lit("state").alias("facet"), F.col("state_label").alias("value")),
        F.when(in_state, F.struct(F.lit("priority").alias("facet"), F.col("priority_label").alias("value"))),
        F.when(in_priority, F.struct(F.lit("category").alias("facet"), F.col("category").alias("value"))),
    )
    return (
        rows.select(F.explode(offers).alias("o"))
        .where(F.col("o").isNotNull())
        .select("o.facet", "o.value")
        .distinct()
    )


# Detail list columns: (display name, fact column).  ID shows the ticket number.
DETAIL_COLUMNS = (
    ("ID", "incident_number"),
    ("Description", "short_description"),
    ("State", "state_label"),
    ("Priority", "priority_label"),
    ("Category", "category"),
    ("Urgency", "urgency"),
    ("Impact", "impact"),
    ("Age (days)", "incident_age_days"),
)


def incident_details(fact: DataFrame, filters: ReportFilters = DEFAULT_FILTERS) -> DataFrame:
    """The report's detail rows: nine display columns, creation cut to the minute.

    Rows keep ``updated_at`` and ``incident_id`` so callers can order them
    most recently updated first (see ``plans.report.incident_details``).
    """
    rows = apply_filters(fact, filters)
    return rows.select(
        *[F.col(src).alias(name) for name, src in DETAIL_COLUMNS],
        F.date_format("created_at", "yyyy-MM-dd HH:mm").alias("Created"),
        "updated_at",
        "incident_id",
    )
