"""Reference SQL pieces (DuckDB dialect) for the jobs' own tests.

Each job module keeps the reference SQL of its answers as top-level constants
next to the job.  These helpers spell out the cleaning rules once, as SQL, so
that the constants state the same rules the Spark code implements.
"""

from __future__ import annotations

RAW = (
    "sys_id",
    "number",
    "short_description",
    "state",
    "priority",
    "urgency",
    "impact",
    "category",
    "subcategory",
    "sys_created_on",
    "sys_updated_on",
)
CODES = ("state", "priority", "urgency", "impact")
TIMES = ("sys_created_on", "sys_updated_on")

TIME_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
NUMBER_SHAPE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def blank_null(c: str) -> str:
    return f"CASE WHEN trim({c}, ' ') <> '' THEN {c} END"


def code(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '{NUMBER_SHAPE}') THEN "
        f"CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN 0 "
        f"ELSE TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]*)', 1) AS INTEGER) END END"
    )


def ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{TIME_SHAPE}') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    )


def typed_select(extra: str = "batch_key, record_index") -> str:
    """SELECT list applying blank-to-null and typing to the raw fields."""
    parts = []
    for f in RAW:
        v = blank_null(f)
        if f in CODES:
            v = code(v)
        elif f in TIMES:
            v = ts(v)
        parts.append(f"{v} AS {f}")
    return ", ".join(parts) + (f", {extra}" if extra else "")


TYPED_CTE = f"typed AS (SELECT {typed_select()} FROM incident_records)"

SILVER_ORDER = "sys_updated_on DESC NULLS LAST, batch_key DESC, record_index DESC"


def silver_cte(order: str = SILVER_ORDER, source: str = "typed") -> str:
    """Typed rows deduplicated per key: the first row in ``order`` wins."""
    return (
        TYPED_CTE
        + f""", silver AS (
  SELECT * EXCLUDE (rn), year(sys_updated_on) AS year, month(sys_updated_on) AS month,
         day(sys_updated_on) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY sys_id ORDER BY {order}) AS rn
        FROM {source} WHERE sys_id IS NOT NULL) r
  WHERE rn = 1)"""
    )


SILVER_CTE = silver_cte()


def gold_cte(as_of: str = "2024-07-01 00:00:00", silver: str = SILVER_CTE) -> str:
    return (
        silver
        + f""", gold AS (
  SELECT s.sys_id AS incident_id, s.number AS incident_number, s.short_description, s.state,
    coalesce(sl.label, 'Unknown') AS state_label, s.priority,
    coalesce(pl.label, 'Unknown') AS priority_label, s.urgency, s.impact,
    coalesce(upper(substr(s.category, 1, 1)) || lower(substr(s.category, 2)), 'Unknown') AS category,
    s.subcategory, s.sys_created_on AS created_at, s.sys_updated_on AS updated_at,
    CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(s.sys_created_on)) / 86400000000.0) AS INTEGER)
      AS incident_age_days
  FROM silver s
  LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE code_set = 'state') sl ON sl.code = s.state
  LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE code_set = 'priority') pl
    ON pl.code = s.priority)"""
    )


def kpi_select(src: str) -> str:
    return f"""SELECT CAST(count(*) AS BIGINT) AS total_incidents,
  CAST(count(*) FILTER (WHERE state_label IS DISTINCT FROM 'Closed') AS BIGINT) AS open_incidents,
  CAST(count(*) FILTER (WHERE state_label IS DISTINCT FROM 'Closed' AND priority_label = 'Critical')
       AS BIGINT) AS critical_open,
  CAST(avg(incident_age_days) AS DOUBLE) AS avg_age_days,
  CAST(count(*) FILTER (WHERE state_label = 'On Hold') AS BIGINT) AS on_hold
FROM {src}"""
