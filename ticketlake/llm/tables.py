"""Reading the corpus tables and cutting lineage through the shared folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import new_work_dir


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later stages start from the files, so a lost executor costs no earlier
    stage, and a frame used several times is computed once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A group with more than this part of all rows counts as large.
LARGE_PART = 1000


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str, spread: str) -> DataFrame:
    """``rows`` with the values of their group (one row per key), null where there is none.

    ``groups`` should be stored; its column ``size`` tells how many rows have
    the key.  The rows of a large group would all meet in one task.  There are
    fewer than LARGE_PART such groups whatever the data, so those are
    broadcast, and their rows are spread by ``spread`` in the join with the rest.
    """
    values = [c for c in groups.columns if c not in (*on, size)]
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_PART > total
    first = groups.where(large).select(*on, F.struct(*values).alias("_large"))
    # Always 0, but not a literal: the planner would leave a literal out of the keys by which rows are dealt.
    zero = F.pmod(size, F.lit(1)).cast("long")
    rest = groups.where(~large).select(*on, zero.alias("_spread"), F.struct(*values).alias("_small"))
    alone = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in on], F.col("_large").isNotNull())
    placed = rows.join(F.broadcast(first), on, "left").withColumn(
        "_spread", F.when(alone, F.xxhash64(spread).bitwiseOR(F.lit(1))).otherwise(F.lit(0).cast("long"))
    )
    joined = placed.join(rest, [*on, "_spread"], "left").withColumn("_found", F.coalesce("_large", "_small"))
    return joined.select(*rows.columns, *[F.col("_found")[c].alias(c) for c in values])
