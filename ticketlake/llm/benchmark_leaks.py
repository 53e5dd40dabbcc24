"""Find benchmark items in documents by spaced-seed hashing, also with words substituted."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.source_mixing import word_count
from ticketlake.llm.tables import read
from ticketlake.llm.text import mixed, slices, split_words, word_hashes

#: 1: the word must match; 0: it is ignored.
SEEDS = ("1110111", "11010111", "1100110011")
#: Added for items of fewer than SHORT_ITEM words, where those leave gaps.
SHORT_SEEDS = ("11111", "11010011")
SHORT_ITEM = 18
#: Shorter items are phrases that clean documents hold too.
LEAST_WORDS = 3
SIMILARITY = 0.8
BLOCK_WORDS = 1_000_000
LEAKS = "doc_id long, item_id long, start_word long, n_words long, similarity double"
_BASE = 0xD6E8FEB86659FD93


def lowered(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with one form of the Greek sigma; items and documents are read alike."""
    return pc.replace_substring(pc.utf8_lower(texts), "ς", "σ")


def seeds_for(words: int, similarity: float = SIMILARITY) -> list[str]:
    """The masks for an item of so many words.

    At the default similarity some mask fits wherever the allowed number of
    words is substituted, in items of up to 14 and of 18 or more words always,
    in the others at more than 99 of 100 choices of places.
    Items shorter than the longest seed get masks of their own length: one
    for each word that may be substituted, or a full match if none may.
    """
    if words >= max(map(len, SEEDS)):
        return [*SEEDS, *SHORT_SEEDS] if words < SHORT_ITEM else list(SEEDS)
    if words - 1 < similarity * words:
        return ["1" * words]
    return ["1" * i + "0" + "1" * (words - i - 1) for i in range(words)]


def seed_hashes(values: np.ndarray, seed: str) -> np.ndarray:
    """Hash at every position of the words that ``seed`` looks at."""
    count = max(len(values) - len(seed) + 1, 0)
    total = np.full(count, len(seed), np.uint64)
    for i, use in enumerate(seed):
        if use == "1":
            total = total * np.uint64(_BASE) + values[i : i + count] + np.uint64(i)
    return mixed(total)


class Items:
    """Benchmark items of one block, by the hashes of their seeds."""

    def __init__(self, item_ids: list[int], texts: list[str | None], similarity: float, least_words: int):
        words = split_words(lowered(pa.array(texts, pa.string())))
        values = word_hashes(words)
        self.ids, self.similarity, self.words = item_ids, similarity, []
        found: dict[str, list[tuple[np.ndarray, int]]] = defaultdict(list)
        for i, (a, b) in enumerate(zip(words.firsts[:-1], words.firsts[1:], strict=True)):
            self.words.append(values[a:b])
            for seed in seeds_for(b - a, similarity) if b - a >= least_words else []:
                found[seed].append((seed_hashes(values[a:b], seed), i))
        self.tables = {}
        for seed, parts in found.items():
            hashes = np.concatenate([h for h, _ in parts])
            item = np.concatenate([np.full(len(h), i) for h, i in parts])
            place = np.concatenate([np.arange(len(h)) for h, _ in parts])
            order = np.argsort(hashes)
            known = np.zeros(1 << 22, bool)
            known[hashes >> np.uint64(42)] = True
            self.tables[seed] = (hashes[order], item[order], place[order], known)

    def hits(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, word where it would start) for every seed that matches, once each."""
        items, starts = [], []
        for seed, (hashes, item, place, known) in self.tables.items():
            asked = seed_hashes(values, seed)
            at = np.flatnonzero(known[asked >> np.uint64(42)])
            low, high = (np.searchsorted(hashes, asked[at], side) for side in ("left", "right"))
            count = high - low
            which = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            items.append(item[which])
            starts.append(np.repeat(at, count) - place[which])
        if not items:
            return np.zeros((2, 0), np.int64)
        return np.unique(np.stack([np.concatenate(items), np.concatenate(starts)]), axis=1)


def _matches(batch: pa.RecordBatch, items: Items) -> Iterator[tuple[int, int, int, int, float]]:
    """(row, item, start word, words, similarity) of each item held by a text of the batch."""
    words = split_words(lowered(batch.column("text")))
    values = word_hashes(words)
    for item, start in zip(*items.hits(values), strict=True):
        own = items.words[item]
        # The text that holds most of the place; words outside it don't match.
        row = int(np.searchsorted(words.firsts, start + len(own) // 2, side="right")) - 1
        if not 0 <= row < batch.num_rows:
            continue
        a, b = max(start, words.firsts[row]), min(start + len(own), words.firsts[row + 1])
        same = int((values[a:b] == own[a - start : b - start]).sum())
        if same >= items.similarity * len(own):
            yield row, item, int(a - words.firsts[row]), int(b - a), same / len(own)


def _blocks(benchmark: DataFrame, similarity: float, least_words: int) -> Iterator[Items]:
    """The benchmark in blocks of about BLOCK_WORDS words, each small enough to broadcast."""
    sized = benchmark.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    count = -(-sized // BLOCK_WORDS)
    for i in range(count):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i).select("item_id", "text").toPandas()
        yield Items(rows["item_id"].tolist(), rows["text"].tolist(), similarity, least_words)


def leaks(
    documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS
) -> DataFrame:
    """Each place where a document holds a benchmark item, with the share of words that match.

    Words are compared in lower case.  Masks that ignore fixed positions are
    hashed over items and documents, so a hit survives substituted words; the
    whole item is then compared word by word at the place of the hit.  A large
    benchmark is read in blocks of a bounded number of words, each compared
    with all documents.  Items of fewer than ``least_words`` words match
    nothing, nor do null texts; repeated rows give their own results.
    """
    spark = documents.sparkSession
    rows, found = documents.selectExpr("cast(doc_id as long) doc_id", "text"), None
    for items in _blocks(benchmark, similarity, least_words):
        block = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                out = list(_matches(batch, block.value))
                if out:
                    row, item, start, count, share = zip(*out, strict=True)
                    ids = pa.array([block.value.ids[i] for i in item], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row)), ids, pa.array(start), pa.array(count), pa.array(share)],
                        [c.split()[0] for c in LEAKS.split(", ")],
                    )

        part = rows.mapInArrow(run, LEAKS)
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], LEAKS) if found is None else found


def without_leaks(
    documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS
) -> DataFrame:
    """The documents that hold no benchmark item (see ``leaks``), with all their columns; one pass, no shuffle."""
    spark = documents.sparkSession
    for items in _blocks(benchmark, similarity, least_words):
        block = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in _matches(batch, block.value)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
