"""Analytics over the landed version history of incidents.

A version is one landed raw row, typed by the cleaning rules and not
deduplicated.  Versions of an incident are ordered by update time, then batch
file, then position in the file, which is a total order.  These operators look
at consecutive versions (state changes, reopenings), first closures, and the
state every incident was in at the end of each day.

Consecutive versions come from ``previous_in_order`` chunked by the hour of the
update time, so an incident with a huge number of versions is spread over many
tasks.  Per-incident results are partial aggregates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.derived import as_of_micros
from ticketlake.operators.clean import KEY, UPDATED, VERSION_ORDER, cleaned_versions, latest_per_key
from ticketlake.operators.ordering import previous_in_order, with_position

CLOSED_CODE = 7
REOPEN_CODES = (1, 2, 3)
CHUNK_SECONDS = 3600
# An incident with more than one in so many of all versions is cut into chunks.
MAX_CROWDED = 1000
# Fields whose change starts a new validity period.
TRACKED_FIELDS = ("state", "priority", "urgency", "impact", "category")


def time_chunk(ts: str = "sys_updated_on", seconds: int = CHUNK_SECONDS) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / seconds)


def crowded_chunk(versions: DataFrame) -> Column:
    """``time_chunk`` of the incidents that hold a large share of all versions, null for all others.

    An ordinary incident has few versions, which one task can take together.
    The large ones are found by a sketch of fixed size; fewer than MAX_CROWDED
    incidents can have such a share, so their keys fit into the plan.
    """
    seen = versions.agg(
        F.expr(f"approx_top_k({KEY}, {MAX_CROWDED}, {10 * MAX_CROWDED})").alias("top"), F.count(F.lit(1)).alias("rows")
    ).first()
    crowded = [key["item"] for key in seen["top"] or [] if key["count"] * MAX_CROWDED > seen["rows"]]
    return F.when(F.col(KEY).isin(crowded), time_chunk())


def dated_versions(records: DataFrame) -> DataFrame:
    """Typed versions with a key and a valid update time."""
    return cleaned_versions(records).where(
        F.col("sys_id").isNotNull() & F.col("sys_updated_on").isNotNull()
    )


def state_pairs(versions: DataFrame) -> DataFrame:
    """Versions with a state, each with the state of the incident's previous one."""
    with_state = versions.where(F.col("state").isNotNull()).select("sys_id", *VERSION_ORDER, "state")
    return previous_in_order(with_state, "sys_id", list(VERSION_ORDER), ["state"], time_chunk())


def state_transitions(versions: DataFrame) -> DataFrame:
    """(from_state, to_state, transitions) over consecutive versions that differ."""
    pairs = state_pairs(versions)
    return (
        pairs.where(F.col("prev_state").isNotNull() & (F.col("prev_state") != F.col("state")))
        .groupBy(F.col("prev_state").alias("from_state"), F.col("state").alias("to_state"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def reopened_incidents(versions: DataFrame) -> DataFrame:
    """Incidents with a Closed version followed directly by an open one."""
    pairs = state_pairs(versions)
    reopen = (F.col("prev_state") == CLOSED_CODE) & F.col("state").isin(list(REOPEN_CODES))
    per_incident = pairs.groupBy("sys_id").agg(
        F.count_if(reopen).alias("reopen_count"),
        F.min(F.when(F.col("state") == CLOSED_CODE, F.col("sys_updated_on"))).alias("first_closed_at"),
        F.max(F.when(reopen, F.col("sys_updated_on"))).alias("last_reopened_at"),
    )
    return per_incident.where(F.col("reopen_count") > 0)


def resolution_times(versions: DataFrame, silver: DataFrame) -> DataFrame:
    """Hours from creation (latest version's) to the first Closed version."""
    closed = (
        versions.where(F.col("state") == CLOSED_CODE)
        .groupBy("sys_id")
        .agg(F.min("sys_updated_on").alias("first_closed_at"))
    )
    created = silver.where(F.col("sys_created_on").isNotNull()).select(
        "sys_id", F.col("sys_created_on").alias("created_at")
    )
    hours = (F.unix_micros("first_closed_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return closed.join(created, "sys_id").select(
        "sys_id", "created_at", "first_closed_at", hours.alias("resolution_hours")
    )


def lower_median_by(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, n, mean, lower median) with the median found without one big task.

    The median is the value at position ceil(n/2) in ascending order.  Rows are
    numbered in (group, value) order across the cluster; each group's start
    position and size then locate its median row exactly.
    """
    ranked = with_position(df.select(group, value), [F.asc(group), F.asc(value)], "_pos")
    stats = ranked.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean"),
        F.min("_pos").alias("_start"),
    )
    target = F.col("_start") + F.ceil(F.col("n") / 2) - 1
    medians = ranked.join(stats.select(group, target.alias("_pos")), [group, "_pos"]).select(
        group, F.col(value).alias("median")
    )
    return stats.join(medians, group).select(group, "n", "mean", "median")


def daily_open_backlog(versions: DataFrame) -> DataFrame:
    """Open incidents at the end of every day from the first to the last update.

    Each incident contributes +1 on the day it is first seen open, -1 on a day
    it ends closed after being open, and so on; a running sum over the days
    gives the backlog.  Only the per-(incident, day) end state is shuffled.
    """
    day_end = (
        versions.withColumn("day", F.to_date("sys_updated_on"))
        .groupBy("sys_id", "day")
        .agg(F.max(F.struct(*VERSION_ORDER, "state")).alias("_last"))
        .select("sys_id", "day", (~F.col("_last.state").eqNullSafe(CLOSED_CODE)).cast("int").alias("open"))
    )
    by_incident = Window.partitionBy("sys_id").orderBy("day")
    deltas = (
        day_end.withColumn("delta", F.col("open") - F.coalesce(F.lag("open").over(by_incident), F.lit(0)))
        .groupBy("day")
        .agg(F.sum("delta").alias("delta"))
    )
    # One row per calendar day in the range: bounded by the dates, not the data.
    days = versions.agg(
        F.to_date(F.min("sys_updated_on")).alias("lo"), F.to_date(F.max("sys_updated_on")).alias("hi")
    ).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(deltas, "day", "left")
        .select("day", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("bigint").alias("open_incidents"))
    )


def version_history(records: DataFrame, number: str) -> DataFrame:
    """Every landed version of ticket ``number``, newest first, keys kept."""
    rows = cleaned_versions(records.where(F.col("number") == number))
    order = [F.desc_nulls_last("sys_updated_on"), F.desc("batch_key"), F.desc("record_index")]
    ranked = with_position(
        rows.select("sys_id", "state", "priority", "sys_updated_on", "batch_key", "record_index"),
        order,
        "version_rank",
    )
    return ranked.select(
        "version_rank", "sys_id", "state", "priority", "sys_updated_on", "batch_key", "record_index"
    )


def daily_open_backlog_by(versions: DataFrame, label: Column, name: str) -> DataFrame:
    """Open incidents at the end of each day, split by a label of the version.

    The label is taken from the incident's last version of the day.  An
    incident that stays open but changes label moves one unit from the old
    label to the new one that day.  Every (day, label) pair of the range is
    present, zeros included, for the labels that ever hold an open incident.
    """
    day_end = (
        versions.withColumn("day", F.to_date("sys_updated_on"))
        .withColumn("_label", label)
        .groupBy("sys_id", "day")
        .agg(F.max(F.struct(*VERSION_ORDER, "state", "_label")).alias("_last"))
        .select(
            "sys_id", "day",
            (~F.col("_last.state").eqNullSafe(CLOSED_CODE)).alias("open"),
            F.col("_last._label").alias("_label"),
        )
    )
    by_incident = Window.partitionBy("sys_id").orderBy("day")
    stepped = day_end.select(
        "day", "open", "_label",
        F.lag("open").over(by_incident).alias("_was_open"),
        F.lag("_label").over(by_incident).alias("_was_label"),
    )
    moves = stepped.select(
        "day",
        F.explode(
            F.array(
                F.when(F.col("open"), F.struct(F.col("_label").alias("_label"), F.lit(1).alias("delta"))),
                F.when(F.coalesce(F.col("_was_open"), F.lit(False)), F.struct(F.col("_was_label").alias("_label"), F.lit(-1).alias("delta"))),
            )
        ).alias("m"),
    ).where(F.col("m").isNotNull())
    deltas = moves.groupBy("day", F.col("m._label").alias("_label")).agg(F.sum("m.delta").alias("delta"))
    bounds = versions.agg(
        F.to_date(F.min("sys_updated_on")).alias("lo"), F.to_date(F.max("sys_updated_on")).alias("hi")
    ).first()  # one row: the calendar range
    if bounds["lo"] is None:
        return deltas.select("day", F.col("_label").alias(name), F.col("delta").cast("bigint").alias("open_incidents")).limit(0)
    span = F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
    # Every day of the range for every label: bounded by calendar and label list.
    grid = deltas.select("_label").distinct().select("_label", F.explode(span).alias("day"))
    running = Window.partitionBy("_label").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(deltas, ["day", "_label"], "left").select(
        "day",
        F.col("_label").alias(name),
        F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("bigint").alias("open_incidents"),
    )


def one_version_per_time(versions: DataFrame, fields) -> DataFrame:
    """``fields`` of each incident at each update time; the last landed row counts."""
    rows = versions.select(KEY, *VERSION_ORDER, *fields)
    return latest_per_key(rows, [KEY, UPDATED], ("batch_key", "record_index")).select(KEY, UPDATED, *fields)


def validity_periods(versions: DataFrame) -> DataFrame:
    """One row per stretch of time in which an incident's tracked fields stayed the same.

    A period starts at the first version and at every version that differs from
    the one before; it lasts until the next period starts (``valid_to`` is null
    for the current one).  Categories are compared without outer spaces and case.
    """
    tidy = versions.withColumn("category", F.lower(F.trim("category")))
    times = one_version_per_time(tidy, TRACKED_FIELDS).withColumn("_run", crowded_chunk(versions))
    steps = previous_in_order(times, KEY, [UPDATED], [UPDATED, *TRACKED_FIELDS], "_run")
    changed = F.col(f"prev_{UPDATED}").isNull()
    for field in TRACKED_FIELDS:
        changed = changed | ~F.col(field).eqNullSafe(F.col(f"prev_{field}"))
    starts = steps.where(changed).select(
        KEY, "_run", F.col(UPDATED).alias("valid_from"), *TRACKED_FIELDS
    )
    followed = previous_in_order(starts, KEY, ["valid_from"], ["valid_from"], "_run", prefix="next_", following=True)
    valid_to = F.col("next_valid_from")
    return followed.select(
        KEY, "valid_from", valid_to.alias("valid_to"), *TRACKED_FIELDS, valid_to.isNull().alias("is_current")
    )


def hours_by_state(versions: DataFrame, as_of: datetime) -> DataFrame:
    """(sys_id, state, hours) spent in every state an incident was in before ``as_of``.

    A state lasts until the incident's next version with a state, the last one
    until ``as_of``; an incident that ends closed spends no more time.
    """
    known = versions.where(F.col("state").isNotNull() & (F.unix_micros(UPDATED) < as_of_micros(as_of)))
    times = one_version_per_time(known, ("state",)).withColumn("_run", crowded_chunk(known))
    steps = previous_in_order(times, KEY, [UPDATED], [UPDATED, "state"], "_run", prefix="next_", following=True)
    end = (
        F.when(F.col("next_state").isNotNull(), F.unix_micros(f"next_{UPDATED}"))
        .when(F.col("state") == CLOSED_CODE, F.unix_micros(UPDATED))
        .otherwise(F.lit(as_of_micros(as_of)))
    )
    return steps.groupBy(KEY, "state").agg((F.sum(end - F.unix_micros(UPDATED)) / 3_600_000_000).alias("hours"))


def time_in_state(labelled_hours: DataFrame) -> DataFrame:
    """Incidents, total and mean hours per state label, repeated visits added up."""
    per_incident = labelled_hours.groupBy("state_label", KEY).agg(F.sum("hours").alias("hours"))
    return per_incident.groupBy("state_label").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("hours").alias("total_hours"), F.avg("hours").alias("mean_hours")
    )
