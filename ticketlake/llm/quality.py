"""Document quality scores learned from preference pairs (Bradley-Terry)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from ticketlake.llm.tables import read, stored
from ticketlake.llm.text import gram_hashes, mixed, slices, split_words, texts_of, utf8, word_hashes

#: Labelled documents are compared within parts of about PART_ROWS, by PAIRS pairs a part.
PART_ROWS = 4_000
PAIRS = 20_000
KEEP_FROM = 0.3
FEATURES = (
    "log words", "word length", "distinct words", "word repeated next", "upper case", "digits", "marks", "other symbols",
    "beyond ASCII", "words with symbols", "words in capitals", "words per line",
)
#: Cells for hashed words and for hashed runs of RUN_BYTES bytes; each holds the root of its share of the text.
CELLS = 128
RUN_BYTES = 4
WIDTH = len(FEATURES) + 2 * CELLS
#: Ridge penalties per pair: the many cells are held back more than the few FEATURES.
PENALTY, CELL_PENALTY = 1e-3, 3e-2
_UPPER, _DIGIT, _MARK, _SYMBOL, _WIDE, _LETTER = (1 << i for i in range(6))
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(0x41, 0x5B)]] = _UPPER | _LETTER
_KIND[[*range(0x61, 0x7B)]] = _LETTER
_KIND[[*range(0x30, 0x3A)]] = _DIGIT
_KIND[[ord(c) for c in ".,;:'\"()-?"]] = _MARK
_KIND[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = _SYMBOL
_KIND[0x80:] = _WIDE


def features(column: pa.Array) -> np.ndarray:
    """FEATURES and cells of every text, from its bytes and word hashes.

    The cells tell which words and character runs a text uses, whatever its
    looks.  ASCII letters count in lower case there.
    """
    data, bounds = utf8(column)
    words = split_words(column)
    kinds, text, counts = _KIND[data], texts_of(words.firsts), np.diff(words.firsts)
    size = len(counts)

    def share(flags: np.ndarray, at: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[at]) / np.maximum(of, 1)

    def in_words(kind: int) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum((kinds & kind) > 0, dtype=np.int64)])
        return total[words.ends] - total[words.starts]

    chars = np.diff(bounds)
    own = mixed(word_hashes(words) + text.astype(np.uint64))
    distinct = np.bincount(text[np.unique(own, return_index=True)[1]], minlength=size) / np.maximum(counts, 1)
    repeated = np.concatenate([own[1:] == own[:-1], [False]])[: len(own)]
    capitals = (in_words(_UPPER) > 1) & (in_words(_UPPER) == in_words(_LETTER))
    lines = share(data == 0x0A, bounds, np.ones(size)) + 1

    def cells(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        cell = (hashes >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)
        found = np.bincount(owner * CELLS + cell, minlength=size * CELLS).reshape(size, CELLS)
        return np.sqrt(found / np.maximum(found.sum(axis=1, keepdims=True), 1))

    lower = split_words(pc.ascii_lower(column))
    runs = mixed(gram_hashes(lower.data.astype(np.uint64), RUN_BYTES))
    of_run = np.repeat(np.arange(size), chars)[: len(runs)]
    whole = np.arange(len(runs)) + RUN_BYTES <= bounds[1:][of_run]  # no run goes over the end of a text
    surface = np.stack(
        [
            np.log1p(counts), share(words.ends - words.starts, words.firsts, counts), distinct,
            share(repeated, words.firsts, counts),
            *(share((kinds & kind) > 0, bounds, chars) for kind in (_UPPER, _DIGIT, _MARK, _SYMBOL, _WIDE)),
            share(in_words(_SYMBOL) > 0, words.firsts, counts), share(capitals, words.firsts, counts),
            np.log1p(counts / lines),
        ],
        axis=1,
    )
    return np.hstack([surface, cells(word_hashes(lower), text), cells(runs[whole], of_run[whole])])


class QualityModel(NamedTuple):
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.center) / self.scale, -8, 8)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; documents at the cut get KEEP_FROM."""
        shift = np.log(KEEP_FROM / (1 - KEEP_FROM))
        return 1 / (1 + np.exp(-np.clip(self.raw(rows) - self.cut + shift, -30, 30)))


def fit(scaled: np.ndarray, labels: np.ndarray, pairs: int = PAIRS, seed: int = 5) -> np.ndarray:
    """Learn weights from pairs of a good and a bad document; both labels must occur.

    The good document of a pair wins with probability sigmoid(difference of
    scores); Newton steps maximise that likelihood over feature differences.
    Every document takes part in a pair, as often as the others of its label.
    """
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    weights, pairs = np.zeros(scaled.shape[1]), max(pairs, len(labels))
    differ = scaled[np.resize(good, pairs)] - scaled[np.random.default_rng(seed).permutation(np.resize(bad, pairs))]
    penalty = len(differ) * np.where(np.arange(len(weights)) < len(FEATURES), PENALTY, CELL_PENALTY)
    for _ in range(25):
        lost = 1 / (1 + np.exp(np.clip(differ @ weights, -30, 30)))
        slope = differ.T @ lost - penalty * weights
        curve = (differ * (lost * (1 - lost))[:, None]).T @ differ + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of WIDTH features from a list column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(float).reshape(-1, WIDTH)


def labelled_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(key, quality, x) of every labelled document; ``key`` is a hash of its doc_id.

    Features are taken before the join, so that no text is shuffled: those of a
    text have the same size however long it is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = features(batch.column("text")).astype(np.float32)
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * WIDTH)
            x = pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), x], ["doc_id", "x"])

    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    texts = documents.select("doc_id", "text")
    found = texts.mapInArrow(run, StructType([texts.schema["doc_id"], StructField("x", ArrayType(FloatType()))]))
    return found.join(known, "doc_id").select(F.xxhash64("doc_id").alias("key"), "quality", "x")


def _center_and_scale(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each feature over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + 2 * WIDTH)
        for batch in batches:
            x = _matrix(batch.column("x"))
            sums += np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()])], ["sums"])

    tasks = rows.select("x").mapInArrow(run, "sums array<double>").collect()  # one row per task
    count, *sums = np.sum([r["sums"] for r in tasks], axis=0)
    mean, square = np.reshape(sums, (2, WIDTH)) / count
    # Rounded, so that the model doesn't depend on the order in which tasks add up.
    return mean.astype(np.float32).astype(float), np.sqrt(np.maximum(square - mean**2, 0)).astype(np.float32) + 1e-6


def train(documents: DataFrame, labels: DataFrame, part_rows: int = PART_ROWS) -> QualityModel:
    """Fit on all labelled documents.

    ``labels`` has doc_id and quality (0 or 1); other labels are ignored.  The
    documents are dealt into parts by a hash of doc_id, weights are learnt in
    each part, and the model has their mean, so no task holds more than a part.
    The cut is the score quantile that leaves as many rows below it as have
    label 0.  With one label only, every document scores above the cut.
    """
    rows = stored(labelled_features(documents, labels), "quality-features")
    sizes = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    bad, total = sizes.get(0, 0), sum(sizes.values())
    if len(sizes) < 2:
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH), 1.0 if bad else -1.0)
    model = QualityModel(*_center_and_scale(rows), np.zeros(WIDTH), 0.0)

    def learn(part: pa.Table) -> pa.Table:
        part = part.sort_by("key")  # so that the model doesn't depend on task order
        known = part["quality"].to_numpy()
        both = 0 < known.sum() < len(known)
        weights = [fit(model.scaled(_matrix(part["x"])), known).tolist()] if both else []
        return pa.table({"key": part["key"][: len(weights)], "rows": pa.array([len(known)] * len(weights), pa.int64()),
                         "weights": pa.array(weights, pa.list_(pa.float64()))})

    parts = F.pmod("key", F.lit(max(1, total // part_rows)))
    learnt = rows.groupBy(parts).applyInArrow(learn, "key long, rows long, weights array<double>").collect()  # one row per part
    if learnt:
        learnt.sort()
        model = model._replace(weights=np.average([r["weights"] for r in learnt], axis=0, weights=[r["rows"] for r in learnt]))

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(batch.column("x"))))], ["raw"])

    around = [(bad - 0.5) / total, (bad + 0.5) / total]  # the last row below the cut and the first above
    cut = rows.select("x").mapInArrow(raw, "raw double").agg(F.percentile_approx("raw", around, 100_000)).first()[0]
    return model._replace(cut=float(np.mean(cut)))


def scored(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every document; null texts count as empty, and repeated rows each get their score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(features(batch.column("text"))))], ["doc_id", "score"]
            )

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, score double")


def good_documents(documents: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that score at least ``keep_from``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(model.score(features(batch.column("text"))) >= keep_from))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of all documents; a fifth of them is held out from training."""
    documents, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    held = held_out(F.col("doc_id"), 5, 0)
    model = train(documents.where(~held), labels.where(~held))
    result = scored(documents, model)
    return result.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
