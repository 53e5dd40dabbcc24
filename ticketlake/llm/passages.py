"""Remove passages that an earlier document already holds, at any position."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.tables import join_groups, read, stored
from ticketlake.llm.text import gram_hashes, mixed, slices, split_words, texts_of, word_hashes

WINDOW_WORDS = 50


def _slide(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def windows(column: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """(text, first word, hash, second hash, anchor) of every window of ``size`` words.

    The anchor is the smallest hash of the short runs inside the window, so
    equal windows have equal anchors and neighbours mostly share theirs.
    """
    words = split_words(column)
    values, short = word_hashes(words), max(1, size // 3)
    if len(values) < size:
        none = np.zeros(0, np.uint64)
        return none.astype(np.int64), none.astype(np.int64), none, none, none
    text = texts_of(words.firsts)[: len(values) - size + 1]
    start = np.arange(len(text))
    inside = start + size <= words.firsts[1:][text]
    anchor = _slide(mixed(gram_hashes(values, short)), size - short + 1)
    first, second = gram_hashes(values, size), gram_hashes(values, size, base=0xA0761D6478BD642F)
    start = start - words.firsts[text]
    return text[inside], start[inside], mixed(first[inside]), mixed(second[inside]) >> np.uint64(33), anchor[inside]


def _anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, _, _, _, anchor = windows(batch.column("text"), size)
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text[new])), pa.array(anchor[new].view(np.int64))], ["doc_id", "anchor"]
            )

    return run


def _candidates(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, _, first, second, anchor = windows(batch.column("text"), size)
            lists = batch.column("anchors")
            owner = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
            shared = np.sort(mixed(lists.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64)))
            asked = mixed(anchor + text.astype(np.uint64))
            at = np.minimum(np.searchsorted(shared, asked), max(len(shared) - 1, 0))
            hit = shared[at] == asked if len(shared) else np.zeros(len(text), bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text[hit])), pa.array(first[hit].view(np.int64)),
                 pa.array(second[hit].astype(np.int32))],
                ["doc_id", "first", "second"],
            )

    return run


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            column = batch.column("text")
            words = split_words(column)
            count, counts = len(words.starts), np.diff(words.firsts)
            whole = batch.column("copied").to_numpy(zero_copy_only=False) & (counts >= size)
            gone = np.repeat(whole, counts)
            lists = batch.column("repeated")
            if len(lists.flatten()):
                text, start, first, _, _ = windows(column, size)
                owner = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
                repeated = mixed(lists.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64))
                hit = np.isin(mixed(first + text.astype(np.uint64)), repeated)
                at = words.firsts[text[hit]] + start[hit]
                cover = np.bincount(at, minlength=count + 1) - np.bincount(at + size, minlength=count + 1)[: count + 1]
                gone = gone | (np.cumsum(cover[:count]) > 0)
            kept = []
            for a, b in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist(), strict=True):
                keep = ~gone[a:b]
                pairs = zip(words.starts[a:b][keep].tolist(), words.ends[a:b][keep].tolist(), strict=True)
                kept.append(b" ".join([words.data[s:e].tobytes() for s, e in pairs]))
            removed = np.bincount(texts_of(words.firsts)[gone], minlength=len(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return run


def without_repeats(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document.

    A word goes if some run of ``size`` words around it also starts in a
    document with a smaller doc_id; ``kept`` joins the other words by a space.
    Runs are judged on the input, so the result depends on no order of work.

    Three narrow tables find them.  Whole copies of an earlier text need no
    search.  Of the other documents, each run's anchor tells which stretches
    can repeat at all; only those runs are hashed (95 bits) and traced to the
    first document that has them, by a grouped minimum.  No step gathers the
    holders of a passage, however many there are.

    Null texts have no words.  Rows without a doc_id keep all words and count
    for no other row; rows that share a doc_id don't repeat each other, and each
    keeps what no earlier document has.
    """
    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    same = [F.xxhash64("text").alias("hash"), F.crc32(F.col("text").cast("binary")).alias("crc")]
    texts = stored(rows.where("doc_id is not null and text is not null").select("doc_id", *same), "text-hashes")
    first = texts.groupBy("hash", "crc").agg(F.min("doc_id").alias("original"), F.count("*").alias("size"))
    several = stored(first.where("size > 1"), "text-groups")
    copied = join_groups(texts, several, ["hash", "crc"], "size", "doc_id").groupBy("doc_id").agg(
        F.min(F.coalesce(F.col("doc_id") > F.col("original"), F.lit(False))).alias("copied")
    )
    copies = stored(copied.where("copied").select("doc_id"), "copies")  # ids of which every text is a copy

    anchors = stored(rows.where("doc_id is not null").mapInArrow(_anchors(size), "doc_id long, anchor long"), "anchors")
    anchors = anchors.join(copies, "doc_id", "left_anti")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("size"))
    shared = stored(shared.where("low < high").select("anchor", "low", "size"), "shared-anchors")
    shared = join_groups(anchors, shared, ["anchor"], "size", "doc_id").where("low is not null").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("anchors")
    )
    runs = rows.join(shared, "doc_id").mapInArrow(_candidates(size), "doc_id long, first long, second int")
    runs = stored(runs, "runs")
    starts = runs.groupBy("first", "second").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("size"))
    starts = stored(starts.where("low < high").drop("high"), "run-starts")
    later = join_groups(runs, starts, ["first", "second"], "size", "doc_id").where("doc_id > low")
    repeated = later.groupBy("doc_id").agg(F.collect_set("first").alias("repeated"))
    marks = repeated.join(copies.withColumn("copied", F.lit(True)), "doc_id", "full")
    marked = rows.join(marks, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("copied", F.lit(False)).alias("copied"),
        F.coalesce("repeated", F.array().cast("array<long>")).alias("repeated"),
    )
    return marked.mapInArrow(_cut(size), "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages of 50 words that an earlier document holds."""
    cut = without_repeats(read(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
