"""Raw incident versions to the cleaned ("silver") incident table.

Stages, each a DataFrame -> DataFrame function:

1. ``blank_fields_to_null`` - blank text means no value.
2. ``type_fields`` - codes to INT, times to TIMESTAMP (UTC), junk to null.
3. ``require_key`` - the key column must exist; rows without a key go.
4. ``latest_per_key`` - keep the newest version of every incident.
5. ``add_date_parts`` - integer year, month and day of the update time, the
   partition columns of the stored table.

``latest_per_key`` is a grouped ``max`` over a struct whose leading fields are
the ordering columns.  Spark runs it as a partial aggregate before the shuffle,
so an incident with millions of versions (an integration that touches the same
ticket all day) is reduced inside each map task and never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ticketlake.functions.parsing import (
    CODE_FIELDS,
    RAW_FIELDS,
    TIME_FIELDS,
    blank_to_null,
    parse_code,
    parse_time,
)

KEY = "sys_id"
UPDATED = "sys_updated_on"
# Version order among rows of one incident: newest update time first (null is
# lowest), then the later batch file, then the later position in that file.
VERSION_ORDER = (UPDATED, "batch_key", "record_index")
PARTITION_COLUMNS = ("year", "month", "day")

SILVER_COLUMNS = RAW_FIELDS + ("batch_key", "record_index") + PARTITION_COLUMNS


def blank_fields_to_null(df: DataFrame, fields=RAW_FIELDS) -> DataFrame:
    """Null every listed string field that is empty or only spaces."""
    present = [f for f in fields if f in df.columns]
    return df.withColumns({f: blank_to_null(f) for f in present})


def type_fields(df: DataFrame) -> DataFrame:
    """Cast code fields to INT and time fields to TIMESTAMP where present."""
    casts = {f: parse_code(f) for f in CODE_FIELDS if f in df.columns}
    casts.update({f: parse_time(f) for f in TIME_FIELDS if f in df.columns})
    return df.withColumns(casts)


def clean_fields(df: DataFrame) -> DataFrame:
    """Blank-to-null and typing in one projection (no rows removed)."""
    return type_fields(blank_fields_to_null(df))


def require_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Fail when ``key`` is not a column; drop rows where it is null."""
    if key not in df.columns:
        raise ValueError(f"input has no {key!r} column; columns are {df.columns}")
    return df.where(F.col(key).isNotNull())


def latest_per_key(df: DataFrame, key=KEY, order=VERSION_ORDER) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (nulls lowest).

    ``key`` may be a column name or a list of names.  The whole winning row is
    carried in the aggregate, so no join back to the input is needed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*order, *rest)).alias("_winner")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def add_date_parts(df: DataFrame, ts: str = UPDATED) -> DataFrame:
    """Integer year, month and day of ``ts``; null when it is null."""
    return df.withColumns(
        {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}
    )


def bronze_to_silver(records: DataFrame, key: str = KEY, columns=None) -> DataFrame:
    """Clean raw versions into one typed row per incident with date parts.

    ``columns`` narrows Silver to those fields (plus the key and the version
    order) before deduplication.  The winning row travels through the shuffle
    whole, and Catalyst cannot prune inside it, so a figure that needs three
    fields should not carry multi-KB descriptions along.
    """
    if key not in records.columns:
        raise ValueError(f"input has no {key!r} column; columns are {records.columns}")
    if columns is not None:
        wanted = [key, *VERSION_ORDER, *columns]
        records = records.select(*[c for c in records.columns if c in wanted])
    typed = require_key(clean_fields(records), key)
    latest = latest_per_key(typed, key)
    silver = add_date_parts(latest)
    ordered = [c for c in SILVER_COLUMNS if c in silver.columns]
    extra = [c for c in silver.columns if c not in ordered]
    return silver.select(*ordered, *extra)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Rows of several batches or runs together, duplicates kept.

    Columns are matched by name; a column missing from a batch comes out null,
    so batches landed before a field was added still line up.
    """
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def cleaned_versions(records: DataFrame) -> DataFrame:
    """Every raw version typed by the cleaning rules, not deduplicated."""
    return clean_fields(records)


def gathered_by_date(silver: DataFrame) -> DataFrame:
    """The same rows, dealt so that a write by update date makes few files.

    The ``rebalance`` hint lets adaptive execution size the files of each date
    partition instead of writing one small file per task and date.
    """
    return silver.hint("rebalance", *PARTITION_COLUMNS)


def write_silver(silver: DataFrame, path: str, mode: str = "append") -> int:
    """Write Silver as Parquet partitioned by update date; return rows written.

    Rows with a null update time go to Hive's default partition.
    """
    observation = Observation("silver_write")
    observed = silver.observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        gathered_by_date(observed)
        .write.mode(mode)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    return int(observation.get["rows"])
