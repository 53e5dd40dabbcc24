"""Language of documents: first the family, then linear machines between its languages."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.quality import held_out
from ticketlake.llm.tables import read
from ticketlake.llm.text import slices, utf8

UNKNOWN = "und"
WIDTH = 2048
TRAINING_ROWS = 4_000
_LETTER = regex.compile(r"\p{L}")
#: Letters in lower case; all other ASCII is one separator.
_FOLD = np.full(256, 0x20, np.uint32)
_FOLD[0x61:0x7B], _FOLD[0x41:0x5B], _FOLD[0x80:] = range(0x61, 0x7B), range(0x61, 0x7B), range(0x80, 0x100)


def profiles(column: pa.Array) -> np.ndarray:
    """Hashed frequencies of three-byte runs, as unit vectors; a text without letters is zero."""
    data, bounds = utf8(column)
    folded, count = _FOLD[data], len(bounds) - 1
    if len(folded) < 3:
        return np.zeros((count, WIDTH), np.float32)
    run = folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA77) + folded[2:] * np.uint32(0xC2B2AE3D)
    place = ((run ^ (run >> 15)) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - WIDTH.bit_length() + 1)
    text = np.repeat(np.arange(count), np.diff(bounds))
    inside = (text[:-2] == text[2:]) & ((folded[:-2] != 0x20) | (folded[1:-1] != 0x20))
    counts = np.bincount(text[:-2][inside] * WIDTH + place[inside], minlength=count * WIDTH).reshape(count, WIDTH)
    rows = np.sqrt(counts, dtype=np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def machine(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Linear support vector machine (squared hinge loss, classes weighed alike); the last weight is the bias."""
    x = np.column_stack([rows, np.ones(len(rows))])
    y = np.where(positive, 1.0, -1.0)
    weigh = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    weights = ahead = np.zeros(x.shape[1])
    rate = 1 / (2 * 2 + penalty)  # rows have a squared length of two at most
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (weigh * y * short))
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


def families(means: np.ndarray) -> list[list[int]]:
    """Group languages whose mean profiles are closer than the average pair, nearest groups first."""
    groups = [[i] for i in range(len(means))]
    alike = means @ means.T
    pairs = [alike[i, j] for i, j in combinations(range(len(means)), 2)]
    limit = float(np.mean(pairs)) if pairs else 0.0
    while len(groups) > 2:
        best, a, b = max((float(alike[np.ix_(groups[a], groups[b])].mean()), a, b) for a, b in combinations(range(len(groups)), 2))
        if best <= limit:
            break
        groups[a] += groups.pop(b)
    return groups


class LanguageModel(NamedTuple):
    languages: list[str]
    families: list[list[int]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[int, int], np.ndarray]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the language, score from 0 to 1) for every profile."""
        x = np.column_stack([rows, np.ones(len(rows))])
        votes = np.full((len(x), len(self.languages)), -np.inf)
        margins = x @ self.family_weights.T
        family, sure = margins.argmax(axis=1), np.ones(len(x))
        if len(self.families) > 1:
            sure = 1 / (1 + np.exp(-4 * margins.max(axis=1)))
        for number, members in enumerate(self.families):
            at = np.flatnonzero(family == number)
            votes[np.ix_(at, members)] = 0
            for a, b in combinations(members, 2):
                margin = x[at] @ self.pair_weights[a, b]
                won = 1 / (1 + np.exp(-4 * margin))
                votes[at, a] += (margin >= 0) + won / 1000  # margins only settle equal votes
                votes[at, b] += (margin < 0) + (1 - won) / 1000
        best = votes.argmax(axis=1)
        for (a, b), weights in self.pair_weights.items():
            for side, sign in ((a, 1), (b, -1)):
                at = np.flatnonzero(best == side)
                sure[at] = np.minimum(sure[at], 1 / (1 + np.exp(-4 * sign * (x[at] @ weights))))
        return best, sure


def fit(rows: np.ndarray, languages: np.ndarray) -> LanguageModel:
    names = sorted(set(languages.tolist()))
    which = np.array([names.index(x) for x in languages.tolist()], np.int64)
    means = np.stack([rows[which == i].mean(axis=0) for i in range(len(names))])
    means = means - means.mean(axis=0)
    groups = families(means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9))
    family = np.stack([machine(rows, np.isin(which, members)) for members in groups])
    pairs = {}
    for members in groups:
        for a, b in combinations(members, 2):
            some = (which == a) | (which == b)
            pairs[a, b] = machine(rows[some], which[some] == a)
    return LanguageModel(names, groups, family, pairs)


def train(documents: DataFrame, most_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on documents with a known lang: at most about ``most_rows``, as many of each.

    Rows are picked by a hash of doc_id.  None if no document has a lang.
    """
    known = documents.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return None
    each = max(2, most_rows // len(sizes))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, each / n))])
    picked = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [r.tobytes() for r in profiles(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "profile"])

    rows = picked.select("text", "lang").mapInArrow(run, "lang string, profile binary").toPandas()
    rows = rows.sort_values(["lang", "profile"])  # so that the model doesn't depend on task order
    if not len(rows):
        return None
    return fit(np.stack([np.frombuffer(r, np.float32) for r in rows["profile"]]), rows["lang"].to_numpy())


def predicted(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every document; UNKNOWN if it has no letter.

    Null texts have none; repeated rows each get their prediction.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = profiles(batch.column("text"))
            data, bounds = utf8(batch.column("text"))
            plain = np.concatenate([[0], np.cumsum((_FOLD[data] != 0x20) & (data < 0x80))])
            lettered = np.diff(plain[bounds]) > 0
            for i in np.flatnonzero(~lettered & (np.diff(bounds) > 0)):
                lettered[i] = bool(_LETTER.search(data[bounds[i] : bounds[i + 1]].tobytes().decode()))
            langs, score = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
            if model is not None and lettered.any():
                best, sure = model.predict(rows[lettered])
                langs[lettered], score[lettered] = np.array(model.languages, object)[best], sure
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of all documents; a third of them is held out from training."""
    documents = read(spark, base_dir, "documents")
    held = held_out(F.col("doc_id"), 3, 1)
    found = predicted(documents, train(documents.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")
