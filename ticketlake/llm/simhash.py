"""SimHash fingerprints of documents, linked by pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.components import smallest_reachable
from ticketlake.llm.tables import join_groups, read, stored
from ticketlake.llm.text import slices

SEED = 42
BITS = 64
CHUNK = 1 << 16
PAIRWISE_RUN = 8
START_SHIFT = 58


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit majority of the XXH64 hashes of all word shingles; 0 without words.

    ASCII letters are lower-cased.  Fewer words than a shingle make one shingle.
    """
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    starts, ends = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    counts, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        pairs = zip(starts[at : at + CHUNK], ends[at : at + CHUNK], strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of the ring segments: one more than bits may differ, three at least."""
    count = max(max_bits + 1, 3)
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def ring_keys(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, index of each key's fingerprint): the buckets where close fingerprints meet.

    With one segment more than bits may differ, some chain of consecutive
    segments stays within its proportional budget all along: no difference in
    its first segment and at most one in the first two.  So each fingerprint
    goes, for every start segment, to the bucket of those two segments and to
    the buckets with one bit of the second flipped.
    """
    ring, keys = segments(max_bits), []
    for start, (shift, width) in enumerate(ring):
        next_shift, next_width = ring[(start + 1) % len(ring)]
        first = (prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)
        second = (prints >> np.uint64(next_shift)) & np.uint64((1 << next_width) - 1)
        whole = np.uint64(start << START_SHIFT) | (first << np.uint64(next_width))
        flips = [0, *(1 << b for b in range(next_width))] if 2 * max_bits >= len(ring) else [0]
        keys += [whole | (second ^ np.uint64(flip)) for flip in flips]
    return np.concatenate(keys), np.tile(np.arange(len(prints)), len(keys))


def close(a: np.ndarray, b: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether fingerprints differ in at most ``max_bits``, checked along the chain from ``start``."""
    ring = segments(max_bits)
    masks = np.array([((1 << width) - 1) << shift for shift, width in ring], np.uint64)
    differ, left, total = a ^ b, np.arange(len(a)), np.zeros(len(a), np.int64)
    for step in range(len(ring)):
        total += np.bitwise_count(differ & masks[(start[left] + step) % len(ring)])
        fits = total * len(ring) <= (step + 1) * max_bits
        differ, left, total = differ[fits], left[fits], total[fits]
    found = np.zeros(len(a), bool)
    found[left] = True
    return found


def _bucket_links(max_bits: int):
    """Links in each bucket: enough pairs to connect what is close there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, prints = np.zeros(0, np.uint64), np.zeros(0, np.uint64)

        def links(key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            start = (key >> np.uint64(START_SHIFT)).astype(np.int64)
            cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
            sizes = np.diff(cuts)
            run_of = np.repeat(np.arange(len(sizes)), sizes)
            small = sizes[run_of] <= PAIRWISE_RUN
            a, b = [], []
            for gap in range(1, PAIRWISE_RUN):
                at = np.flatnonzero((run_of[gap:] == run_of[:-gap]) & small[gap:])
                at = at[close(prints[at], prints[at + gap], start[at], max_bits)]
                a.append(prints[at])
                b.append(prints[at + gap])
            for r in np.flatnonzero(sizes > PAIRWISE_RUN):
                x = prints[cuts[r] : cuts[r + 1]]
                roots = x[connected(x, max_bits)]
                a.append(x[x != roots])
                b.append(roots[x != roots])
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(side).view(np.int64)) for side in (a, b)], ["a", "b"]
            )

        for batch in batches:
            if batch.num_rows:
                key = np.concatenate([key, batch.column("key").to_numpy().view(np.uint64)])
                prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
                whole = int(np.searchsorted(key.view(np.int64), key.view(np.int64)[-1]))  # the last bucket may go on
                if whole:
                    yield links(key[:whole], prints[:whole])
                    key, prints = key[whole:], prints[whole:]
        if len(key):
            yield links(key, prints)

    return run


def connected(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the index of one that stands for all it is linked with.

    Walks outwards from a fingerprint and compares only with those not reached
    yet, so a dense group costs few comparisons beyond its size.
    """
    roots, left = np.arange(len(prints)), np.arange(len(prints))
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(prints[left] ^ prints[reached.pop()]) <= max_bits
            roots[left[near]] = root
            reached.extend(left[near].tolist())
            left = left[~near]
    return roots


def near_documents(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and
    component_id is the smallest doc_id reachable.  Equal fingerprints count
    once in the search.  Null and wordless texts have fingerprint 0 and are
    linked like any other; rows that share a doc_id are linked by their own
    texts; a null doc_id never names a component.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            keys, of = ring_keys(values.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(values[of])], ["key", "fingerprint"])

    distinct = prints.groupBy("fingerprint").agg(F.count("*").alias("size"), F.min("doc_id").alias("least"))
    distinct = stored(distinct, "distinct-fingerprints")
    buckets = distinct.select("fingerprint").mapInArrow(spread, "key long, fingerprint long").repartition("key").sortWithinPartitions("key")
    edges = buckets.mapInArrow(_bucket_links(max_bits), "a long, b long")
    parts = smallest_reachable(edges)
    # Fingerprints learn their component first, then documents that of their fingerprint.
    placed = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "size", "least", F.coalesce("component", "fingerprint").alias("part")
    )
    first = placed.groupBy("part").agg(F.min("least").alias("component_id"), F.count("*").alias("members"))
    named = join_groups(placed, stored(first, "components"), ["part"], "members", "fingerprint")
    named = stored(named.select("fingerprint", "size", "component_id"), "fingerprint-components")
    return join_groups(prints, named, ["fingerprint"], "size", "doc_id").select("doc_id", "fingerprint", "component_id")


def one_of_each(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents whose doc_id is the smallest of their near-duplicate group.

    A document without a doc_id can't be told from others like it, so it stays.
    """
    groups = near_documents(documents, shingle_words, max_bits)
    keep = groups.where("doc_id = component_id or doc_id is null").select("doc_id").distinct()
    return documents.join(keep, documents["doc_id"].eqNullSafe(keep["doc_id"]), "left_semi")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_documents(read(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
