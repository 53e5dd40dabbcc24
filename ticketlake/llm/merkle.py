"""Merkle manifests: one digest fixes a whole data set, and a short path proves any row of it."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ticketlake.llm.tables import stored
from ticketlake.operators.ordering import join_small, with_position

#: Levels of the tree that one stored record spans.
RECORD_LEVELS = 8
#: Stands for the row's own digest in a step of its path.
OWN = "*"
_PATHS = [StructField("children", ArrayType(StringType())), StructField("paths", ArrayType(ArrayType(StringType())))]


class Manifest(NamedTuple):
    """``leaves`` has every row with its tree and rank, ``trees`` one row per tree, ``records`` the stored layers."""

    leaves: DataFrame
    trees: DataFrame
    records: list[DataFrame]
    fanout: int


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text; ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def climb(nodes: list[str], levels: int, fanout: int) -> list[list[str]]:
    """The digests of each level above ``nodes``, lowest first, ``nodes`` included."""
    rows = [nodes]
    for _ in range(levels):
        below = rows[-1]
        rows.append([sha256("".join(below[i : i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return rows


def descend(rows: list[list[str]], place: int, fanout: int) -> list[str]:
    """From the top of ``rows`` to the lowest node ``place``: what is passed by at each level, lowest level first."""
    steps = []
    for level in range(len(rows) - 2, -1, -1):
        chosen = place // fanout**level  # the leading digits of the place, one more at each level
        first = chosen - chosen % fanout
        run = rows[level][first : first + fanout]
        run[chosen - first] = OWN
        steps.append("".join(run))
    return steps[::-1]


def _levels(count: Column, fanout: int) -> Column:
    """Levels above so many nodes until one remains."""
    powers = [p for p in (fanout**k for k in range(63)) if p < 1 << 62]
    return F.size(F.filter(F.array(*map(F.lit, powers)), lambda p: p < count))


def _layers(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Stored records (tree, rank, levels, height, children, node), the lowest layer first.

    ``nodes`` has tree, rank, node and the levels of its tree.  A record joins
    up to ``fanout ** RECORD_LEVELS`` neighbours, so no group grows with the data.
    """
    schema = "tree long, rank long, levels int, height int, children array<string>, node string"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("children").to_pylist(), batch.column("height").to_pylist(), strict=True)
            tops = [climb(children, height, fanout)[-1][0] for children, height in pairs]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.string())], [*batch.schema.names, "node"])

    found, left = [], nodes.agg(F.max("levels")).first()[0] or 0
    while not found or left > 0:
        groups = nodes.groupBy("tree", _above("rank", fanout), "levels").agg(
            F.array_sort(F.collect_list(F.struct("rank", "node"))).alias("below")
        )
        rows = groups.select(
            "tree", "rank", F.greatest(F.col("levels") - RECORD_LEVELS, F.lit(0)).alias("levels"),
            F.least("levels", F.lit(RECORD_LEVELS)).alias("height"), F.col("below.node").alias("children"),
        )
        nodes = stored(rows.mapInArrow(hashed, schema), "merkle-records")
        found.append(nodes)
        left -= RECORD_LEVELS
    return found


def _above(rank: str, fanout: int) -> Column:
    return F.expr(f"{rank} div {fanout**RECORD_LEVELS}").alias("rank")


def _opened(records: list[DataFrame], tops: DataFrame, wanted: DataFrame, fanout: int) -> DataFrame:
    """``wanted`` (tree, rank and other columns) with the path of each, by descent from ``tops``.

    Each layer looks its records up by digest.  Requests that pass the same
    record travel as one row, at most one record's children together.
    """
    asked = [wanted]
    for _ in records[1:]:
        asked.append(asked[-1].select("tree", _above("rank", fanout)).distinct())

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                children, height, above, requests = (row.column(c)[0] for c in ("children", "height", "path", "asked"))
                rows, above = climb(children.as_py(), height.as_py(), fanout), above.as_py()
                places = [r["rank"].as_py() % fanout**RECORD_LEVELS for r in requests]
                paths = [descend(rows, place, fanout) + above for place in places]
                yield pa.RecordBatch.from_arrays(
                    [row.column("tree"), row.column("asked"), pa.array([[rows[0][p] for p in places]], pa.list_(pa.string())),
                     pa.array([paths], pa.list_(pa.list_(pa.string())))],
                    ["tree", "asked", "children", "paths"],
                )

    for record, requests in zip(reversed(records), reversed(asked), strict=True):
        rest = [c for c in requests.columns if c != "tree"]
        groups = requests.groupBy("tree", _above("rank", fanout)).agg(F.collect_list(F.struct(*rest)).alias("asked"))
        store = record.select("node", "height", "children").dropDuplicates(["node"])
        found = tops.join(groups, ["tree", "rank"]).join(store, "node").select("tree", "asked", "children", "height", "path")
        schema = StructType([found.schema["tree"], found.schema["asked"], *_PATHS])
        each = F.explode(F.arrays_zip("asked", "children", "paths")).alias("one")
        tops = found.mapInArrow(walk, schema).select("tree", each).select(
            "tree", "one.asked.*", F.col("one.children").alias("node"), F.col("one.paths").alias("path")
        )
    return tops


def manifest(leaves: DataFrame, group: str, order: list[str], fanout: int = 2) -> Manifest:
    """The tree of all rows: one subtree for each value of ``group``, joined under one root.

    ``leaves`` has a digest column ``leaf``, ``group`` and the ``order``
    columns; names that begin with an underscore are kept for internal use.
    Nulls come first and are a group of their own, and rows that tie in
    ``order`` come by digest, so equal tables give equal roots.
    """
    first = [F.asc_nulls_first(c) for c in (group, *order, "leaf")]
    placed = with_position(stored(leaves, "merkle-leaves"), first, "_at")
    groups = placed.groupBy(F.col(group).alias("_group")).agg(F.min("_at").alias("_first"), F.count("*").alias("_count"))
    groups = with_position(groups, [F.asc("_first")], "_tree")
    ranked = join_small(placed, groups, placed[group].eqNullSafe(groups["_group"])).select(
        *leaves.columns, "_tree", (F.col("_at") - F.col("_first")).alias("_rank"), _levels(F.col("_count"), fanout).alias("_levels")
    )
    nodes = ranked.select(
        F.col("_tree").alias("tree"), F.col("_rank").alias("rank"), F.col("_levels").alias("levels"), F.col("leaf").alias("node")
    )
    records = _layers(nodes, fanout)
    trees = records[-1].select("tree", F.col("node").alias("subroot"))
    tops = trees.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("rank"), F.col("subroot").alias("node"))
    above = _layers(tops.withColumn("levels", _levels(F.lit(trees.count()), fanout)), fanout)
    top = above[-1].select("tree", "rank", "node", F.array().cast("array<string>").alias("path"))
    paths = _opened(above, top, tops.select("tree", "rank"), fanout)
    root = top.first()
    trees = trees.join(paths.select((F.col("rank") + 1).alias("tree"), "path"), "tree").withColumn(
        "root", F.lit(root and root["node"]).cast("string")
    )
    return Manifest(ranked.drop("_levels"), stored(trees, "merkle-trees"), records, fanout)


def proofs(of: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """Rows of the manifest with subroot, root and path; all rows unless ``wanted`` picks some of ``of.leaves``.

    A path has one text for each level, lowest first: the digests that stand
    beside the row's own, which ``*`` marks.
    """
    rows = of.leaves if wanted is None else wanted
    kept = [c for c in rows.columns if c not in ("_tree", "_rank")]
    asked = rows.select(F.col("_tree").alias("tree"), F.col("_rank").alias("rank"), F.struct(*kept).alias("row"))
    tops = of.trees.select("tree", F.lit(0).cast("long").alias("rank"), F.col("subroot").alias("node"), "path")
    found = _opened(of.records, tops, asked, of.fanout)
    return join_small(found, of.trees.select("tree", "subroot", "root"), "tree").select("row.*", "subroot", "root", "path")


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a row's digest and path lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.replace(step, F.lit(OWN), own), 256))


def siblings(path: str | Column) -> Column:
    """All digests beside a row's path, as one text."""
    return F.replace(F.array_join(path, ""), F.lit(OWN), F.lit(""))
