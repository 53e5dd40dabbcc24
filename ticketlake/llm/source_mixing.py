"""Mix document sources to target weights in equal-token blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ticketlake.llm.tables import read, stored
from ticketlake.llm.text import WORD_PATTERN
from ticketlake.operators.ordering import join_small

BLOCK_TOKENS = 32
MOST_REPEATS = 3
SHARD_DOCUMENTS = 1_000


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, votes: str, seats: str, within: Sequence[str] = ()) -> DataFrame:
    """Give whole seats to parties by highest Sainte-Lague quotients; adds ``quota``.

    ``parties`` has one row per party with its ``votes`` and, the same in every
    row of a group ``within``, the number of ``seats``.  Each party starts with
    its rounded share, which is near the answer; the seats still missing go to
    the highest quotients votes / (2 k + 1), surplus seats leave the lowest.
    Ties go to the larger party, then to the smaller ``party`` value.  Parties
    without votes get none.
    """
    group = W.partitionBy(*within) if within else W.partitionBy(F.lit(0))
    share = F.coalesce(F.try_divide(F.col(votes), F.col("_votes")), F.lit(0.0))
    start = (
        parties.withColumn("_votes", F.sum(votes).over(group))
        .withColumn("_start", F.when(share > 0, F.floor(share * F.col(seats) + 0.5)).otherwise(0).cast("long"))
        .withColumn("_short", F.col(seats) - F.sum("_start").over(group))
        # One party moves by its share of the shortfall, give or take one.
        .withColumn("_reach", F.ceil(F.abs("_short") * share + 2).cast("long"))
    )
    steps = F.when(
        F.col("_short") > 0, F.sequence(F.lit(1).cast("long"), F.col("_reach"))
    ).when(F.col("_short") < 0, F.sequence(F.lit(0).cast("long"), F.least("_reach", F.col("_start")) - 1))
    moves = start.where((F.col("_short") != 0) & (share > 0) & ((F.col("_short") > 0) | (F.col("_start") > 0)))
    moves = moves.select(*within, "party", votes, "_short", "_start", F.explode(steps).alias("_step"))
    seat = F.when(F.col("_short") > 0, F.col("_start") + F.col("_step")).otherwise(F.col("_start") - F.col("_step"))
    quotient = F.col(votes) / (2 * seat - 1)
    order = [F.when(F.col("_short") > 0, -quotient).otherwise(quotient)]
    order += [F.when(F.col("_short") > 0, -F.col(votes)).otherwise(F.col(votes)), F.col("party")]
    moved = (
        moves.withColumn("_rank", F.row_number().over(group.orderBy(*order)))
        .where(F.col("_rank") <= F.abs("_short"))
        .groupBy(*within, "party")
        .agg(F.sum(F.signum("_short")).cast("long").alias("_moved"))
    )
    return (
        start.join(moved, [*within, "party"], "left")
        .withColumn("quota", F.col("_start") + F.coalesce("_moved", F.lit(0)))
        .drop("_votes", "_start", "_short", "_reach", "_moved")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Target tokens per source; ``sizes`` has (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the size of the whole corpus by weight.  A source is used ``most_repeats``
    times at most; what it can't take is shared by the others by weight.  Seen
    from the source that fills up first, the full ones are a prefix, so
    running sums settle all of them in one pass over one row per source.
    """
    named = W.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    pick = F.array(*[F.lit(float(w)) for w in weights])
    table = sizes.withColumn("party", F.row_number().over(named).cast("long")).withColumn(
        "weight", F.element_at(pick, ((F.col("party") - 1) % len(weights) + 1).cast("int"))
    )
    table = table.withColumn("cap", F.col("source_size") * float(most_repeats))
    by_fill = W.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), "party")
    earlier, later = by_fill.rowsBetween(W.unboundedPreceding, -1), by_fill.rowsBetween(0, W.unboundedFollowing)
    left = F.sum("source_size").over(W.partitionBy(F.lit(0))) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    table = table.withColumn("_rate", left / F.sum("weight").over(later))
    table = table.withColumn("_open", F.col("_rate") * F.col("weight") < F.col("cap"))
    first_open = F.min_by("_rate", F.when(F.col("_open"), F.col("cap") / F.col("weight"))).over(W.partitionBy(F.lit(0)))
    return table.withColumn(
        "target", F.when(F.col("_open"), first_open * F.col("weight")).otherwise(F.col("cap"))
    ).drop("weight", "cap", "_rate", "_open")


def mix(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    block_tokens: int = BLOCK_TOKENS,
    most_repeats: int = MOST_REPEATS,
    shard_documents: int = SHARD_DOCUMENTS,
    seed: int = 17,
) -> DataFrame:
    """How many tokens of every document the mix takes.

    ``documents`` has doc_id, source and size.  The whole mix is as large as
    the corpus and is counted in blocks of ``block_tokens``.  Sainte-Lague
    quotients give every source its number of blocks, and every shard of a
    source (documents dealt by a seeded hash) its part of them.  A shard lays
    its documents end to end in seeded order and takes its quota of blocks from
    the front, in whole passes first; so repeats are spread evenly and a rerun
    takes the same blocks.

    Adds source_size, target and taken.  Null sources form one source; empty
    documents take nothing; rows that share a doc_id are documents of their
    own; an empty table gives an empty result.  Each shard holds about
    ``shard_documents`` rows whatever the size of its source.
    """
    documents = stored(documents.select("doc_id", "source", "size"), "mix-sizes")
    per_source = documents.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    shards = F.ceil(F.col("documents") / shard_documents).cast("long").alias("shards")
    targets = source_targets(per_source.select("source", "source_size", shards), weights, most_repeats).withColumn(
        "seats", F.ceil(F.sum("source_size").over(W.partitionBy(F.lit(0))) / block_tokens).cast("long")
    )
    quotas = stored(
        apportion(targets, "target", "seats").select(
            F.col("source").alias("named"), F.col("party").alias("source_no"), "source_size", "target", "shards",
            F.col("quota").alias("source_quota"),
        ),
        "mix-quotas",
    )
    dealt = join_small(documents, quotas, F.col("source").eqNullSafe(F.col("named"))).withColumn(
        "party", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards")
    )
    cells = dealt.groupBy("source_no", "party").agg(
        F.sum("size").alias("cell_size"), F.first("source_quota").alias("source_quota")
    )
    cells = apportion(cells, "cell_size", "source_quota", ["source_no"]).select(
        "source_no", "party", "cell_size", "quota"
    )
    laid = W.partitionBy("source_no", "party").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    before = F.sum("size").over(laid.rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    placed = dealt.withColumn("before", before).join(cells, ["source_no", "party"])
    take = F.least(F.col("quota") * block_tokens, F.col("cell_size") * most_repeats)
    passes = F.when(F.col("cell_size") > 0, F.floor(take / F.col("cell_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), take - passes * F.col("cell_size") - F.col("before")))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", (passes * F.col("size") + rest).cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with their columns.

    A document of which a block boundary takes only a part is kept whole when
    at least half of it is taken.  Empty documents are left out.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    sized = documents.groupBy(key.alias("doc_id"), "source").agg(F.sum(word_count(F.col("text"))).alias("size"))
    taken = mix(sized, **options).select(
        F.col("doc_id").alias("_taken"), F.col("source").alias("_from"),
        F.round(F.try_divide("taken", "size")).cast("int").alias("_copies"),
    )
    same = key.eqNullSafe(F.col("_taken")) & F.col("source").eqNullSafe(F.col("_from"))
    copies = documents.join(taken.where("_copies > 0"), same)
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*documents.columns)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take of every document in a corpus-sized mix with source weights 1, 2, 3 in turn."""
    documents = read(spark, base_dir, "documents")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken", "source")
