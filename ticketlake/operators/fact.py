"""The warehouse fact table: build, upsert, diff and age refresh.

The fact table has one row per incident with readable state and priority
labels, a standard category and the incident's age in days at a fixed clock
(``as_of``).  Labels come from the ``code_labels`` table.  That table is a
small code list; it is collected only after a size check and turned into a
``CASE`` expression, which keeps the lookup inside whole-stage code generation.
Past the size limit the lookup falls back to an ordinary join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.derived import age_days, standardize_category
from ticketlake.operators.clean import latest_per_key

UNKNOWN = "Unknown"

# Documented code lists, used when no code_labels table is given.
DEFAULT_STATE_LABELS = {1: "New", 2: "In Progress", 3: "On Hold", 7: "Closed"}
DEFAULT_PRIORITY_LABELS = {1: "Critical", 2: "High", 3: "Moderate", 4: "Low", 5: "Planning"}

# Largest code list collected to build an inline lookup.
MAX_INLINE_LABELS = 10_000

FACT_COLUMNS = (
    "incident_id",
    "incident_number",
    "short_description",
    "state",
    "state_label",
    "priority",
    "priority_label",
    "urgency",
    "impact",
    "category",
    "subcategory",
    "created_at",
    "updated_at",
    "incident_age_days",
)

# Partition column of stored fact tables: the creation month as yyyyMM.
CREATED_MONTH = "created_yyyymm"


def with_created_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(CREATED_MONTH, F.year("created_at") * 100 + F.month("created_at"))


def label_maps(code_labels: DataFrame, max_rows: int = MAX_INLINE_LABELS):
    """``{code_set: {code: label}}`` from ``code_labels``, or None when too big."""
    rows = (
        code_labels.select("code_set", "code", "label")
        .dropDuplicates(["code_set", "code"])
        .limit(max_rows + 1)
        .collect()
    )
    if len(rows) > max_rows:
        return None
    maps: dict[str, dict[int, str]] = {}
    for r in rows:
        maps.setdefault(r["code_set"], {})[r["code"]] = r["label"]
    return maps


def label_case(code: str | Column, mapping: dict, default: str = UNKNOWN) -> Column:
    """``CASE code WHEN k THEN label ... ELSE default END``."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, label in sorted(mapping.items()):
        label = default if label is None else label
        expr = F.when(code == k, F.lit(label)) if expr is None else expr.when(code == k, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def add_labels(
    df: DataFrame,
    code_labels: DataFrame | None = None,
    targets=(("state", "state_label"), ("priority", "priority_label")),
    default: str = UNKNOWN,
) -> DataFrame:
    """Add a label column for each (code column, label column) pair.

    ``code_labels`` is the code-label table, a mapping already built from it by
    ``label_maps`` (reused across many loads), or None for the documented lists.
    """
    if code_labels is None:
        maps = {"state": DEFAULT_STATE_LABELS, "priority": DEFAULT_PRIORITY_LABELS}
    elif isinstance(code_labels, dict):
        maps = code_labels
    else:
        maps = label_maps(code_labels)
    if maps is not None:
        return df.withColumns(
            {out: label_case(code, maps.get(code, {}), default) for code, out in targets}
        )
    for code, out in targets:
        lookup = code_labels.where(F.col("code_set") == code).select(
            F.col("code").alias(f"_{out}_code"), F.col("label").alias(f"_{out}")
        ).dropDuplicates([f"_{out}_code"])
        df = (
            df.join(lookup, F.col(code) == F.col(f"_{out}_code"), "left")
            .withColumn(out, F.coalesce(F.col(f"_{out}"), F.lit(default)))
            .drop(f"_{out}_code", f"_{out}")
        )
    return df


SILVER_TYPES = {
    "sys_id": "string", "number": "string", "short_description": "string", "state": "int",
    "priority": "int", "urgency": "int", "impact": "int", "category": "string",
    "subcategory": "string", "sys_created_on": "timestamp", "sys_updated_on": "timestamp",
}


def build_fact(silver: DataFrame, as_of: datetime, code_labels=None, keep=()) -> DataFrame:
    """The 14 fact columns from cleaned incidents, one row per Silver row.

    Silver fields left out by a narrowed Silver (see ``bronze_to_silver``)
    come out null; figures built on a narrowed Silver must not use them.
    ``keep`` names extra Silver columns to carry after the fact columns.
    """
    missing = {c: F.lit(None).cast(t) for c, t in SILVER_TYPES.items() if c not in silver.columns}
    labelled = add_labels(silver.withColumns(missing) if missing else silver, code_labels)
    return labelled.select(
        F.col("sys_id").alias("incident_id"),
        F.col("number").alias("incident_number"),
        "short_description",
        "state",
        "state_label",
        "priority",
        "priority_label",
        "urgency",
        "impact",
        standardize_category("category").alias("category"),
        "subcategory",
        F.col("sys_created_on").alias("created_at"),
        F.col("sys_updated_on").alias("updated_at"),
        age_days("sys_created_on", as_of).alias("incident_age_days"),
        *keep,
    )


def refresh_ages(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Recompute ``incident_age_days`` against ``as_of`` (stored ages go stale)."""
    return fact.withColumn("incident_age_days", age_days("created_at", as_of))


def _merge_candidates(current: DataFrame, changes: DataFrame, tie_columns=()) -> DataFrame:
    """Union of both inputs with a source rank: a change beats a current row."""
    cols = list(FACT_COLUMNS)
    cur = current.select(*cols, F.lit(0).alias("_from_change"), *[F.lit(None).cast(t).alias(n) for n, t in tie_columns])
    chg = changes.select(*cols, F.lit(1).alias("_from_change"), *[F.col(n).cast(t) for n, t in tie_columns])
    return cur.unionByName(chg)


def merge_with_origin(current: DataFrame, changes: DataFrame, as_of: datetime, tie_columns=()) -> DataFrame:
    """Winner per incident with ``_from_change`` and ``_had_current`` flags.

    The winner has the greatest ``updated_at`` (null lowest); on a tie a
    change beats a current row, then ``tie_columns`` (e.g. batch order)
    decide.  Tied current rows are normally exact copies and collapse to one.
    """
    candidates = _merge_candidates(current, changes, tie_columns).withColumn(
        "_is_current", (F.col("_from_change") == 0)
    )
    order = ["updated_at", "_from_change", *[n for n, _ in tie_columns]]
    rest = [c for c in candidates.columns if c not in order and c not in ("incident_id", "_is_current")]
    picked = candidates.groupBy("incident_id").agg(
        F.max(F.struct(*order, *rest)).alias("_w"),
        F.max("_is_current").alias("_had_current"),
    )
    merged = picked.select(
        "incident_id",
        *[F.col(f"_w.{c}").alias(c) for c in order + rest],
        "_had_current",
    )
    return refresh_ages(merged, as_of)


def merge_facts(current: DataFrame, changes: DataFrame, as_of: datetime, tie_columns=()) -> DataFrame:
    """Upsert ``changes`` into ``current``: one row per incident, ages current."""
    return merge_with_origin(current, changes, as_of, tie_columns).select(*FACT_COLUMNS)


def snapshot_diff(current: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """``inserted`` / ``updated`` / ``unchanged`` per incident of the merged load."""
    merged = merge_with_origin(current, changes, as_of)
    change = (
        F.when(~F.col("_had_current"), F.lit("inserted"))
        .when(F.col("_from_change") == 1, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return merged.select("incident_id", change.alias("change"))


def age_refresh_report(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Stored versus recomputed age for every row, with a staleness flag."""
    fresh = age_days("created_at", as_of)
    return fact.select(
        "incident_id",
        "created_at",
        F.col("incident_age_days").alias("stored_age_days"),
        fresh.alias("incident_age_days"),
        (~F.col("incident_age_days").eqNullSafe(fresh)).alias("age_changed"),
    )


def latest_fact_rows(fact: DataFrame) -> DataFrame:
    """Newest row per incident of a fact table that holds several loads."""
    return latest_per_key(fact.select(*FACT_COLUMNS), "incident_id", ("updated_at",))
