"""Upkeep of the warehouse fact table: clearing re-run loads, repairing gaps.

``settled_rows`` keeps one row per incident of a table that several loads were
appended to, and ``load_leftovers`` says per creation month what that removed.
``compare_with_source`` holds a full scan of the source against the table and
names the incidents that incremental runs missed or left stale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.clean import KEY, UPDATED, clean_fields, latest_per_key, require_key
from ticketlake.operators.fact import CREATED_MONTH, FACT_COLUMNS, with_created_month

_SCAN_ORDER = (UPDATED, "scan_id", "page_offset", "element_index")


def settled_rows(fact: DataFrame) -> DataFrame:
    """The newest row of every incident with its creation month as yyyyMM."""
    rows = latest_per_key(fact.select(*FACT_COLUMNS), "incident_id", ("updated_at", "created_at"))
    return with_created_month(rows)


def row_digest(fact: DataFrame) -> Column:
    """SHA-256 that is equal only for rows equal in all fact columns, nulls included."""
    times = {c for c, t in fact.dtypes if t == "timestamp"}  # JSON text would cut microseconds
    fields = [F.unix_micros(c).alias(c) if c in times else F.col(c) for c in FACT_COLUMNS]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def load_leftovers(fact: DataFrame, settled: DataFrame) -> DataFrame:
    """Per creation month: rows before, exact copies, superseded versions, rows after."""
    digests = with_created_month(fact.select("created_at", row_digest(fact).alias("_digest")))
    copies = digests.groupBy(CREATED_MONTH, "_digest").agg(F.count(F.lit(1)).alias("_n"))
    before = copies.select(CREATED_MONTH, F.col("_n").alias("before"), (F.col("_n") - 1).alias("copies"), F.lit(0).alias("after"))
    after = settled.groupBy(CREATED_MONTH).agg(F.count(F.lit(1)).alias("after")).select(
        CREATED_MONTH, F.lit(0).alias("before"), F.lit(0).alias("copies"), "after"
    )
    totals = before.unionByName(after).groupBy(CREATED_MONTH).agg(
        F.sum("before").alias("rows_before"), F.sum("copies").alias("exact_copies"), F.sum("after").alias("rows_after")
    )
    month = F.col(CREATED_MONTH)
    return totals.select(
        F.format_string("%04d-%02d", F.floor(month / 100), month % 100).alias("_text"), "*"
    ).select(
        F.when(month.isNotNull(), F.col("_text")).alias("created_month"),
        "rows_before",
        "exact_copies",
        (F.col("rows_before") - F.col("exact_copies") - F.col("rows_after")).alias("superseded"),
        "rows_after",
    )


def compare_with_source(scanned: DataFrame, fact: DataFrame) -> DataFrame:
    """The newest scanned version of every incident, typed, with its status in the table.

    ``missing``: the table has no row; ``stale``: its newest row is older or has
    no update time although the source does; ``current``: anything else.
    """
    newest = latest_per_key(require_key(clean_fields(scanned)), KEY, _SCAN_ORDER)
    loaded = fact.groupBy(F.col("incident_id").alias(KEY)).agg(
        F.max("updated_at").alias("warehouse_updated_at"), F.lit(True).alias("_loaded")
    )
    source, warehouse = F.col(UPDATED), F.col("warehouse_updated_at")
    behind = (source > warehouse) | (source.isNotNull() & warehouse.isNull())
    status = F.when(F.col("_loaded").isNull(), "missing").when(behind, "stale").otherwise("current")
    return newest.join(loaded, KEY, "left").withColumn("status", status).drop("_loaded")
