"""Order-dependent operators that stay distributed.

``with_position`` numbers a whole table in a total order.  A window
``row_number()`` without ``partitionBy`` would pull every row into one task;
instead the table is range-partitioned and sorted, each row gets its index
inside its partition, and a per-partition row count (one row per partition)
gives each partition's offset.  The sorted table is checkpointed to the shared
checkpoint folder first so that the counts and the rows come from the same
partitioning.

``page`` returns one limit/offset slice; the limit is the feature.  Spark keeps
only ``offset + limit`` rows per task before the final merge, which is little
for the first pages.  For deep ones the rows before the page are counted by
coarse keys instead, and only the stretch that holds the page is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.session import ensure_checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` plus a 1-based BIGINT position in ``order`` over the whole table."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_row_id", _INDEX_BITS)
    index = F.col("_row_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the offsets table is bounded by the partition count.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    positioned = ranked.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    # The broadcast join keeps the range partitions and their order, so the
    # result is already in ``order`` without another sort.
    return positioned.select(*df.columns, (F.col("_offset") + index + 1).cast("bigint").alias(name))


def previous_in_order(
    df: DataFrame,
    key: str | list[str],
    order: list[str],
    carry: list[str],
    chunk: Column | str,
    prefix: str = "prev_",
    following: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous
    row of the same ``key`` in ``order`` (null on the key's first row), or with
    ``following`` on the next row (null on the last).

    ``order`` must be a total order within a key.  ``chunk`` cuts each key's
    rows into contiguous runs of that order (for example the hour of an update
    time).  The lag runs within (key, chunk), so one very large key is spread
    over many tasks; the first row of each chunk takes the last row of the
    preceding chunk, found on a per-chunk summary of two rows' worth of data.

    A key whose rows have no chunk (null) stays whole and is left out of that
    summary.  If ``chunk`` names a column of ``df``, the rows stay where the
    first call put them, and a second call with that column moves none.
    """
    keys = [key] if isinstance(key, str) else list(key)
    run = chunk if isinstance(chunk, str) else "_chunk"
    d = df if isinstance(chunk, str) else df.withColumn(run, chunk)
    neighbour, nearest = (F.lead, F.min) if following else (F.lag, F.max)
    inside = Window.partitionBy(*keys, run).orderBy(*order)
    d = d.withColumn("_in_chunk", neighbour(F.struct(*carry)).over(inside))
    # The summary reads the window's output (rows whose in-chunk neighbour is
    # missing: exactly one at the chunk's edge), so it shares the window's
    # shuffle instead of scanning and shuffling the input a second time.
    edge = F.col("_in_chunk").isNull() & F.col(run).isNotNull()
    bounds = d.groupBy(*keys, run).agg(
        F.min(F.when(edge, F.struct(*order))).alias("_edge"),
        nearest(F.struct(F.struct(*order).alias("o"), F.struct(*carry).alias("v"))).alias("_nearest"),
    ).where(F.col("_edge").isNotNull())
    across = Window.partitionBy(*keys).orderBy("_edge")
    bounds = bounds.select(*keys, run, neighbour("_nearest").over(across).alias("_other_chunk"))
    joined = d.join(bounds, [*keys, run], "left")
    cols = []
    for c in carry:
        from_chunk = F.col(f"_other_chunk.v.{c}")
        cols.append(
            F.when(F.col("_in_chunk").isNotNull(), F.col(f"_in_chunk.{c}")).otherwise(from_chunk).alias(prefix + c)
        )
    return joined.select(*df.columns, *cols)


MAX_BROADCAST_ROWS = 100_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a large table to a small one, broadcasting the small side after a size check.

    A broadcast hash join never shuffles ``big``, so a join key that holds a
    large share of its rows cannot pile up in one task.  The small side is
    counted first (up to ``max_rows + 1`` rows); beyond the limit the join is
    left to the planner and adaptive execution.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


#: Offsets up to this many rows are sorted away, deeper ones are skipped by counting.
SORTED_OFFSET = 10_000


def page(df: DataFrame, order: list[Column], offset: int, limit: int, name: str = "position", seek: list[Column] = ()) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` in ``order``, with their position.

    ``seek`` names keys that never fall in ``order``, coarse ones first and
    none null (for example the hour, then the second of the leading time).
    While more than SORTED_OFFSET rows lie before the page, the rows are counted
    per key and only the keys that the page touches are looked at further.
    """
    before = 0
    for key in seek:
        if offset - before <= SORTED_OFFSET:
            break
        counts = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
        # One row per key: hours of the history, then seconds of an hour, and so on.
        through = counts.withColumn("_through", F.sum("_rows").over(Window.orderBy("_key")) + before)
        first = F.col("_through") - F.col("_rows")
        touched = through.where((F.col("_through") > offset) & (first < offset + limit))
        low, high, skipped = touched.agg(F.min("_key"), F.max("_key"), F.min(first)).first()
        if low is None:  # the page lies behind the last row
            return df.limit(0).withColumn(name, F.lit(0).cast("bigint"))
        df, before = df.where(key.between(F.lit(low), F.lit(high))), skipped
        if low != high:  # the next key is in order only among rows that share this one
            break
    head = df.orderBy(*order).limit(offset - before + limit)
    numbered = head.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + before).cast("bigint"))
    return numbered.where(F.col(name) > offset)
