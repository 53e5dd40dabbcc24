"""Jobs over the landed version history (not deduplicated)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import clean, history
from ticketlake.operators import fact as fact_ops
from ticketlake.plans._sql import SILVER_CTE, TYPED_CTE, gold_cte
from ticketlake.plans.pipeline import AS_OF
from ticketlake.session import prepare
from ticketlake.sources.tables import CODE_LABELS, INCIDENT_RECORDS, read_table

# Ticket number whose full history the history view shows.
HISTORY_NUMBER = "INC0009999999"


def _records(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, INCIDENT_RECORDS)


def _versions(spark: SparkSession, base: str) -> DataFrame:
    return history.dated_versions(_records(spark, base))


def state_transitions(spark: SparkSession, base: str) -> DataFrame:
    return history.state_transitions(_versions(spark, base))


def reopened_incidents(spark: SparkSession, base: str) -> DataFrame:
    return history.reopened_incidents(_versions(spark, base))


def resolution_times(spark: SparkSession, base: str) -> DataFrame:
    records = _records(spark, base)
    silver = clean.bronze_to_silver(records, columns=("sys_created_on",))
    return history.resolution_times(history.dated_versions(records), silver)


def resolution_time_by_priority(spark: SparkSession, base: str) -> DataFrame:
    """Mean and lower-median hours to first closure per current priority label."""
    records = _records(spark, base)
    silver = clean.bronze_to_silver(records, columns=("sys_created_on", "priority"))
    times = history.resolution_times(history.dated_versions(records), silver)
    labels = fact_ops.build_fact(silver, AS_OF, read_table(spark, base, CODE_LABELS)).select(
        "incident_id", "priority_label"
    )
    labelled = times.join(labels, times.sys_id == labels.incident_id).select("priority_label", "resolution_hours")
    stats = history.lower_median_by(labelled, "priority_label", "resolution_hours")
    return stats.select(
        "priority_label",
        stats.n.alias("incidents"),
        stats.mean.alias("mean_hours"),
        stats.median.alias("median_hours"),
    )


def daily_open_backlog(spark: SparkSession, base: str) -> DataFrame:
    return history.daily_open_backlog(_versions(spark, base))


def daily_open_backlog_by_priority(spark: SparkSession, base: str) -> DataFrame:
    """Open incidents at the end of each day per priority label of that day."""
    prepare(spark)
    records = read_table(spark, base, INCIDENT_RECORDS)
    versions = fact_ops.add_labels(
        history.dated_versions(records),
        read_table(spark, base, CODE_LABELS),
        targets=(("priority", "priority_label"),),
    )
    return history.daily_open_backlog_by(versions, F.col("priority_label"), "priority_label")


def incident_version_history(spark: SparkSession, base: str) -> DataFrame:
    return history.version_history(_records(spark, base), HISTORY_NUMBER)


def incident_validity_periods(spark: SparkSession, base: str) -> DataFrame:
    """What was true of every incident, and from when to when."""
    return history.validity_periods(_versions(spark, base))


def time_in_state(spark: SparkSession, base: str) -> DataFrame:
    """How long incidents spend in each state, such as waiting on hold."""
    hours = history.hours_by_state(_versions(spark, base), AS_OF)
    labels = read_table(spark, base, CODE_LABELS)
    return history.time_in_state(fact_ops.add_labels(hours, labels, targets=(("state", "state_label"),)))


# Reference SQL (DuckDB) for the jobs above.

_VERSIONS = f"""{TYPED_CTE}, v AS (SELECT * FROM typed
  WHERE sys_id IS NOT NULL AND sys_updated_on IS NOT NULL)"""
_PAIRS = f"""{_VERSIONS}, p AS (SELECT sys_id, sys_updated_on, state,
  lag(state) OVER (PARTITION BY sys_id ORDER BY sys_updated_on, batch_key, record_index) AS prev
  FROM v WHERE state IS NOT NULL)"""

STATE_TRANSITIONS_SQL = f"""WITH {_PAIRS}
SELECT prev AS from_state, state AS to_state, CAST(count(*) AS BIGINT) AS transitions
FROM p WHERE prev IS NOT NULL AND prev <> state GROUP BY 1, 2"""
REOPENED_INCIDENTS_SQL = f"""WITH {_PAIRS}
SELECT sys_id, CAST(count(*) FILTER (WHERE prev = 7 AND state IN (1, 2, 3)) AS BIGINT) AS reopen_count,
  min(sys_updated_on) FILTER (WHERE state = 7) AS first_closed_at,
  max(sys_updated_on) FILTER (WHERE prev = 7 AND state IN (1, 2, 3)) AS last_reopened_at
FROM p GROUP BY sys_id HAVING count(*) FILTER (WHERE prev = 7 AND state IN (1, 2, 3)) > 0"""
_CLOSED = """c AS (SELECT sys_id, min(sys_updated_on) AS first_closed_at FROM typed
  WHERE sys_id IS NOT NULL AND sys_updated_on IS NOT NULL AND state = 7 GROUP BY 1),
t AS (SELECT c.sys_id, s.sys_created_on AS created_at, c.first_closed_at,
  (epoch_us(c.first_closed_at) - epoch_us(s.sys_created_on)) / 3600000000.0 AS resolution_hours
  FROM c JOIN silver s USING (sys_id) WHERE s.sys_created_on IS NOT NULL)"""
RESOLUTION_TIMES_SQL = f"WITH {SILVER_CTE}, {_CLOSED} SELECT * FROM t"
RESOLUTION_TIME_BY_PRIORITY_SQL = f"""WITH {gold_cte()}, {_CLOSED},
l AS (SELECT g.priority_label, t.resolution_hours FROM t JOIN gold g ON g.incident_id = t.sys_id),
r AS (SELECT *, row_number() OVER (PARTITION BY priority_label ORDER BY resolution_hours) AS rn,
        count(*) OVER (PARTITION BY priority_label) AS n FROM l)
SELECT priority_label, CAST(max(n) AS BIGINT) AS incidents, avg(resolution_hours) AS mean_hours,
  max(resolution_hours) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_hours
FROM r GROUP BY 1"""
DAILY_OPEN_BACKLOG_SQL = f"""WITH {_VERSIONS},
days AS (SELECT CAST(unnest(generate_series(min(CAST(sys_updated_on AS DATE)),
  max(CAST(sys_updated_on AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM v),
l AS (SELECT sys_id, CAST(sys_updated_on AS DATE) AS day, state, row_number() OVER (
  PARTITION BY sys_id, CAST(sys_updated_on AS DATE)
  ORDER BY sys_updated_on DESC, batch_key DESC, record_index DESC) AS rn FROM v),
e AS (SELECT sys_id, day, state FROM l WHERE rn = 1),
g AS (SELECT days.day, i.sys_id FROM days CROSS JOIN (SELECT DISTINCT sys_id FROM e) i),
j AS (SELECT g.day, e.day AS seen, e.state FROM g ASOF LEFT JOIN e ON g.sys_id = e.sys_id AND g.day >= e.day)
SELECT day, CAST(count(*) FILTER (WHERE seen IS NOT NULL AND state IS DISTINCT FROM 7) AS BIGINT)
  AS open_incidents FROM j GROUP BY 1"""
INCIDENT_VERSION_HISTORY_SQL = f"""WITH {TYPED_CTE}
SELECT row_number() OVER (ORDER BY sys_updated_on DESC NULLS LAST, batch_key DESC, record_index DESC)
  AS version_rank, sys_id, state, priority, sys_updated_on, batch_key, record_index
FROM typed WHERE number = '{HISTORY_NUMBER}'"""
DAILY_OPEN_BACKLOG_BY_PRIORITY_SQL = f"""WITH {_VERSIONS},
days AS (SELECT CAST(unnest(generate_series(min(CAST(sys_updated_on AS DATE)),
  max(CAST(sys_updated_on AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM v),
l AS (SELECT sys_id, CAST(sys_updated_on AS DATE) AS day, state,
  coalesce((SELECT label FROM code_labels c WHERE c.code_set = 'priority' AND c.code = v.priority LIMIT 1), 'Unknown')
    AS priority_label,
  row_number() OVER (PARTITION BY sys_id, CAST(sys_updated_on AS DATE)
    ORDER BY sys_updated_on DESC, batch_key DESC, record_index DESC) AS rn FROM v),
e AS (SELECT sys_id, day, state, priority_label FROM l WHERE rn = 1),
g AS (SELECT days.day, i.sys_id FROM days CROSS JOIN (SELECT DISTINCT sys_id FROM e) i),
j AS (SELECT g.day, e.day AS seen, e.state, e.priority_label FROM g
  ASOF LEFT JOIN e ON g.sys_id = e.sys_id AND g.day >= e.day),
o AS (SELECT day, priority_label FROM j WHERE seen IS NOT NULL AND state IS DISTINCT FROM 7),
labels AS (SELECT DISTINCT priority_label FROM o)
SELECT days.day, labels.priority_label, CAST(count(o.day) AS BIGINT) AS open_incidents
FROM days CROSS JOIN labels LEFT JOIN o ON o.day = days.day AND o.priority_label = labels.priority_label
GROUP BY 1, 2"""
_TRACKED = "state, priority, urgency, impact, category"
INCIDENT_VALIDITY_PERIODS_SQL = f"""WITH {_VERSIONS},
o AS (SELECT sys_id, sys_updated_on AS t, state, priority, urgency, impact, lower(trim(category, ' ')) AS category,
  row_number() OVER (PARTITION BY sys_id, sys_updated_on ORDER BY batch_key DESC, record_index DESC) AS rn FROM v),
p AS (SELECT *, row({_TRACKED}) AS now, lag(row({_TRACKED})) OVER w AS before, row_number() OVER w AS k
  FROM o WHERE rn = 1 WINDOW w AS (PARTITION BY sys_id ORDER BY t)),
s AS (SELECT sys_id, t AS valid_from, lead(t) OVER (PARTITION BY sys_id ORDER BY t) AS valid_to, {_TRACKED}
  FROM p WHERE k = 1 OR now IS DISTINCT FROM before)
SELECT *, valid_to IS NULL AS is_current FROM s"""
TIME_IN_STATE_SQL = f"""WITH {_VERSIONS},
o AS (SELECT sys_id, sys_updated_on AS t, state, row_number() OVER (PARTITION BY sys_id, sys_updated_on
    ORDER BY batch_key DESC, record_index DESC) AS rn
  FROM v WHERE state IS NOT NULL AND sys_updated_on < TIMESTAMP '2024-07-01'),
n AS (SELECT sys_id, t, state, lead(t) OVER (PARTITION BY sys_id ORDER BY t) AS next FROM o WHERE rn = 1),
h AS (SELECT sys_id, coalesce((SELECT label FROM code_labels c WHERE c.code_set = 'state' AND c.code = n.state LIMIT 1),
    'Unknown') AS state_label,
  CASE WHEN next IS NOT NULL THEN epoch(next) - epoch(t) WHEN state = 7 THEN 0
    ELSE epoch(TIMESTAMP '2024-07-01') - epoch(t) END / 3600.0 AS hours FROM n)
SELECT state_label, CAST(count(DISTINCT sys_id) AS BIGINT) AS incidents, sum(hours) AS total_hours,
  sum(hours) / count(DISTINCT sys_id) AS mean_hours FROM h GROUP BY 1"""
