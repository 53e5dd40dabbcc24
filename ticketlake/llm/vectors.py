"""Near-duplicate vectors by Euclidean p-stable hashing with exact cosine checks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.components import merge, smallest_reachable
from ticketlake.llm.tables import join_groups, read, stored
from ticketlake.operators.ordering import join_small

BLOCK_ROWS = 2048
RECALL = 0.998
#: Width of a projection's cells in units of the distance at the threshold.
CELL_WIDTH = 8.0
#: Unrelated vectors that a vector may meet in a bucket; only short sketches are compared there.
BUCKET_MATES = 32
SKETCH_BITS = 256


class HashPlan(NamedTuple):
    width: float
    projections: int
    tables: int


def collision(distance: float, width: float) -> float:
    """Chance that one quantised Gaussian projection puts two points into one cell."""
    r = width / distance
    tail = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan_hashes(rows: int, cosine: float, recall: float = RECALL) -> HashPlan:
    """Projections and tables for ``rows`` unit vectors.

    Enough projections that a vector meets about BUCKET_MATES unrelated
    (orthogonal) vectors per table, then enough tables that a pair right at the threshold
    meets in some table with probability ``recall``; closer pairs do so more
    surely.
    """
    near, far = math.sqrt(max(2 - 2 * cosine, 1e-6)), math.sqrt(2)
    width = CELL_WIDTH * near
    projections = max(4, math.ceil(math.log(max(rows / BUCKET_MATES, 2)) / -math.log(collision(far, width))))
    met = collision(near, width) ** projections
    return HashPlan(width, projections, math.ceil(math.log(1 - recall) / math.log(1 - met)))


def sketch_bits_apart(cosine: float) -> int:
    """Most bits in which the sketches of two vectors at the threshold differ.

    A sketch holds the signs of random projections.  Each differs with a chance
    in proportion to the angle; eight standard deviations are allowed on top,
    so the sketches lose no link that matters.
    """
    share = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    return math.ceil(SKETCH_BITS * share + 8 * math.sqrt(SKETCH_BITS * share * (1 - share)))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = RECALL, seed: int = 11) -> DataFrame:
    """Links, component and keeper of every vector.

    ``vectors`` has vec_id and embedding.  Normalised vectors are hashed by
    quantised random projections into several tables.  In the buckets only
    short sketches meet; vectors with a sketch close to theirs are then fetched
    and compared by cosine in double precision, and a pair is counted in the
    first table where it meets.  Equal vectors are compared once.  A bucket of
    many vectors is cut into blocks that are compared two at a time, so neither
    memory nor output of a task grows with a bucket.

    Adds n_links (other vectors within the threshold), component_id (smallest
    vec_id reachable by links) and kept.  Vectors that are null, zero or hold
    null or non-finite values link with nothing, nor do vectors of different
    lengths; each row counts, and rows that share a vec_id are linked by their
    own vectors.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~odd & F.exists("v", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    groups = rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    groups = stored(groups.withColumn("rep", F.monotonically_increasing_id()), "vectors")  # numbered once, by the write
    plan = plan_hashes(groups.count(), cosine, recall)
    hashed = stored(
        groups.select("rep", "copies", "v").mapInArrow(
            _hasher(plan, seed), "rep long, copies long, unit binary, keys array<long>, sketch binary"
        ),
        "vector-hashes",
    )
    place = ["at", "key", "low", "high"]
    buckets = hashed.select("rep", F.posexplode("keys").alias("at", "key"), "sketch")
    full = buckets.groupBy("at", "key").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK_ROWS)
    full = stored(full, "full-buckets")
    blocks = F.coalesce(F.ceil(F.col("size") / BLOCK_ROWS), F.lit(1)).cast("int")
    members = (
        join_small(buckets, full, ["at", "key"], "left")
        .withColumn("block", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("at", "key", "rep", "sketch", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    near = members.repartition(*place).sortWithinPartitions(*place).mapInArrow(
        _sketch_mates(sketch_bits_apart(cosine)), "at int, key long, low int, high int, rep long, block int"
    )
    pairs = near.join(hashed.drop("sketch"), "rep").repartition(*place).sortWithinPartitions(*place)
    found = stored(pairs.mapInArrow(_comparer(cosine), "rep long, links long, root long"), "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    parts = smallest_reachable(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    placed = groups.select("rep", "least").join(parts, F.col("rep") == F.col("node"), "left").select(
        "rep", "least", F.coalesce("component", "rep").alias("part")
    )
    first = placed.groupBy("part").agg(F.min("least").alias("component"), F.count("*").alias("members"))
    named = join_groups(placed, stored(first, "vector-components"), ["part"], "members", "rep")
    known = groups.join(links, "rep", "left").join(named.select("rep", "component"), "rep").select("v", "copies", "links", "component")
    known = stored(known.withColumn("equal", F.col("copies")), "known-vectors")
    linked = join_groups(rows.withColumn("v", F.when(usable, F.col("v"))), known, ["v"], "copies", "vec_id")
    component = F.coalesce("component", "vec_id")
    return linked.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("equal", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _hasher(plan: HashPlan, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projections: dict[int, tuple] = {}
        signs: dict[int, np.ndarray] = {}
        mix = np.random.default_rng(seed).integers(1, 2**63, (1, 1, plan.projections), dtype=np.int64) | 1
        for batch in batches:
            column = batch.column("v")
            sizes = np.diff(np.asarray(column.offsets))
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                for at in range(0, part.num_rows, BLOCK_ROWS):
                    some = part.slice(at, BLOCK_ROWS)
                    x = some.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
                    x = x / np.linalg.norm(x, axis=1, keepdims=True)
                    if size not in projections:
                        rng = np.random.default_rng([seed, size])
                        shape = plan.tables * plan.projections
                        projections = {size: (rng.standard_normal((size, shape)), rng.uniform(0, plan.width, shape))}
                        signs = {size: rng.standard_normal((size, SKETCH_BITS))}
                    lines, shifts = projections[size]
                    sketch = np.packbits(x @ signs[size] > 0, axis=1)
                    cells = np.floor((x @ lines + shifts) / plan.width).astype(np.int64)
                    keys = (cells.reshape(len(x), plan.tables, -1) * mix).sum(axis=2) + size
                    offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * plan.tables)
                    yield pa.RecordBatch.from_arrays(
                        [some.column("rep"), some.column("copies"), pa.array([r.tobytes() for r in x], pa.binary()),
                         pa.ListArray.from_arrays(offsets, pa.array(keys.ravel())), pa.array([r.tobytes() for r in sketch], pa.binary())],
                        ["rep", "copies", "unit", "keys", "sketch"],
                    )

    return run


def _sketch_mates(most_bits: int):
    """Members of each bucket (or of two of its blocks) whose sketch is close to another one's."""
    names = ["at", "key", "low", "high", "rep", "block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches, names[:4]):
            count = table.num_rows
            if count < 2:
                continue
            words = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(count, -1)
            close = np.zeros(count, bool)
            for at in range(0, count, 256):
                apart = np.zeros((len(words[at : at + 256]), count), np.int64)
                for word in words.T:
                    apart += np.bitwise_count(word[at : at + 256, None] ^ word[None, :])
                close[at : at + 256] = (apart <= most_bits).sum(axis=1) > 1  # itself and another
            if close.any():
                yield table.select(names).filter(pa.array(close)).combine_chunks().to_batches()[0]

    return run


def _comparer(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of(batches, ["at", "key", "low", "high"]):
            unit = [np.frombuffer(x, np.float64) for x in table.column("unit").to_pylist()]
            if len({len(x) for x in unit}) > 1:
                raise ValueError("vectors of different lengths met in one bucket")
            reps, copies = (table.column(c).to_numpy() for c in ("rep", "copies"))
            order = np.argsort(reps)
            x, reps, copies = np.stack(unit)[order], reps[order], copies[order]
            keys = np.stack(table.column("keys").to_pylist())[order]
            block = table.column("block").to_numpy()[order]
            table_no, two = table.column("at")[0].as_py(), table.column("low")[0] != table.column("high")[0]
            links, roots = np.zeros(len(x), np.int64), np.arange(len(x))
            for at in range(0, len(x), 256):
                a, b = np.nonzero(x[at : at + 256] @ x[at:].T >= cosine)
                a, b = a + at, b + at
                fresh = (a < b) & ((block[a] != block[b]) | (not two))
                a, b = a[fresh], b[fresh]
                for earlier in range(table_no):
                    if not len(a):
                        break
                    fresh = keys[a, earlier] != keys[b, earlier]
                    a, b = a[fresh], b[fresh]
                links += np.bincount(a, copies[b], len(x)).astype(np.int64) + np.bincount(b, copies[a], len(x)).astype(np.int64)
                merge(roots, a, b)
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(reps[some]), pa.array(links[some]), pa.array(reps[roots[some]])], ["rep", "links", "root"]
            )

    return run


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, also over the ends of batches; rows come sorted by key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        if held and any(held[-1].column(k)[0] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings at a cosine of 0.95."""
    return near_vectors(read(spark, base_dir, "embeddings"))
