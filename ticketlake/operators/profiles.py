"""Profiles of the landed rows: spellings, key conflicts, churn, approximations.

The approximate figures use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary for percentiles), which are
partial aggregates and never gather a group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.derived import month_of, standardize_category
from ticketlake.functions.parsing import blank_to_null, is_blank, parse_time
from ticketlake.operators.ordering import page

DISTINCT_RSD = 0.01  # HyperLogLog++ relative standard deviation
PERCENTILE_ACCURACY = 10_000  # rank error about 1 / accuracy


def category_variants(records: DataFrame) -> DataFrame:
    """Raw category spellings with their row counts and standard name."""
    counts = records.groupBy(F.col("category").alias("raw_category")).agg(F.count(F.lit(1)).alias("rows"))
    raw = F.col("raw_category")
    standard = F.when(raw.isNull() | is_blank(raw), F.lit("Unknown")).otherwise(standardize_category(raw))
    return counts.select("raw_category", "rows", standard.alias("standardized"))


def incident_number_conflicts(records: DataFrame) -> DataFrame:
    """Keys with several ticket numbers and numbers shared by several keys."""
    pairs = (
        records.select(blank_to_null("sys_id").alias("sys_id"), blank_to_null("number").alias("number"))
        .where(F.col("sys_id").isNotNull() & F.col("number").isNotNull())
        .distinct()
    )
    by_key = pairs.groupBy("sys_id").agg(F.count(F.lit(1)).alias("distinct_count")).where("distinct_count > 1")
    by_number = pairs.groupBy("number").agg(F.count(F.lit(1)).alias("distinct_count")).where("distinct_count > 1")
    return by_key.select(F.lit("sys_id").alias("kind"), F.col("sys_id").alias("value"), "distinct_count").unionByName(
        by_number.select(F.lit("number").alias("kind"), F.col("number").alias("value"), "distinct_count")
    )


def version_churn(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` incidents with the most landed rows.

    Distinct update times are counted in two grouped steps, (incident, time)
    then incident, so a hot incident is reduced map-side at each step.
    """
    key = F.col("sys_id")
    per_time = (
        records.where(key.isNotNull() & ~is_blank(key))
        .groupBy("sys_id", parse_time("sys_updated_on").alias("_ts"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_key = per_time.groupBy("sys_id").agg(
        F.sum("_rows").alias("rows"),
        F.count("_ts").alias("distinct_updates"),
        F.min("_ts").alias("first_update"),
        F.max("_ts").alias("last_update"),
    )
    order = [F.desc("rows"), F.asc("sys_id")]
    ranked = page(per_key, order, 0, top, "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "sys_id", "rows", "distinct_updates", "first_update", "last_update"
    )


def change_page(records: DataFrame, since: str, offset: int, limit: int) -> DataFrame:
    """One page of landed changes since ``since``, oldest first, total order."""
    ts = parse_time("sys_updated_on")
    rows = records.withColumn("_ts", ts).where(F.col("_ts") >= F.lit(since).cast("timestamp"))
    order = [F.asc("_ts"), F.asc_nulls_first("sys_id"), F.asc("batch_key"), F.asc("record_index")]
    second = F.unix_seconds("_ts")
    out = page(rows, order, offset, limit, seek=[F.floor(second / 3600), second, F.coalesce("sys_id", F.lit(""))])
    return out.select("position", *[c for c in records.columns])


def approx_distinct_incidents_by_month(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    key = F.col("sys_id")
    ts = parse_time("sys_updated_on")
    rows = records.where(key.isNotNull() & ~is_blank(key) & ts.isNotNull())
    return rows.groupBy(month_of(ts).alias("month")).agg(
        F.approx_count_distinct("sys_id", rsd).cast("double").alias("approx_incidents")
    )


def approx_age_quantiles(fact: DataFrame, group: str = "priority_label", accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    rows = fact.where(
        F.col("created_at").isNotNull() & F.col("incident_age_days").isNotNull() & F.col(group).isNotNull()
    )
    q = F.percentile_approx("incident_age_days", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("ages"), q.alias("_q")).select(
        group, "ages",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def top_subcategories(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most frequent subcategories with their counts.

    Counts are exact: a grouped count is partially aggregated per task and only
    ``top`` rows per task reach the final top-k merge, so exactness costs no
    more than a sketch would here.
    """
    sub = blank_to_null("subcategory")
    counts = records.where(sub.isNotNull()).groupBy("subcategory").agg(F.count(F.lit(1)).alias("approx_rows"))
    ranked = page(counts, [F.desc("approx_rows"), F.asc("subcategory")], 0, top, "rank")
    return ranked.select("subcategory", "approx_rows", F.col("rank").cast("int").alias("rank"))

