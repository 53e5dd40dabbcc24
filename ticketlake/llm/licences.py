"""Find licences in texts with a generalised suffix automaton over the words of known notices."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.licence_texts import NOTICES, PHRASES
from ticketlake.llm.tables import read
from ticketlake.llm.text import slices, split_words, texts_of, word_hashes

#: A word is a run of digits, ASCII letters and all signs beyond ASCII.
WORD_BREAK = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: Shorter matches are left out of chains.
LEAST_MATCH = 3
#: A notice counts when this share of its words is covered.
LEAST_SHARE = 0.6
SPAN = "struct<label:string,phrase:boolean,first_word:long,last_word:long,share:double>"


class Match(NamedTuple):
    """Text words ``first`` to ``last`` stand in a notice, there ending at word ``there``."""

    first: int
    last: int
    there: int


class Automaton:
    """All word runs of several texts, with the places where each occurs.

    The size grows with the given texts only, which must be few enough to send
    to every executor (the built-in ones have under a thousand words).
    """

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]], least: int = LEAST_MATCH):
        texts = [*phrases, *(text for _, text in notices)]
        self.labels, self.phrases, self.least = [*phrases.values(), *(label for label, _ in notices)], len(phrases), least
        words = split_words(pc.ascii_lower(pa.array(texts, pa.string())), WORD_BREAK)
        self.vocabulary, ids = np.unique(word_hashes(words), return_inverse=True)
        self.texts = [ids[a:b].tolist() for a, b in zip(words.firsts[:-1], words.firsts[1:], strict=True)]
        size = len(self.vocabulary)
        self.pairs, self.phrase_pairs = np.zeros((size, size), bool), np.zeros((size, size), bool)
        self.next, self.link, self.length, self.places = [{}], [-1], [0], [[]]
        for number, text in enumerate(self.texts):
            last = 0
            for at, word in enumerate(text):
                last = self._add(last, word)
                self.places[last].append((number, at))
            a, b = text[:-1], text[1:]
            self.pairs[a, b] = True
            if number < self.phrases:
                self.phrase_pairs[a, b] = True
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]
        self.places[0] = []
        #: Phrases with which a state's runs end: (phrase, words).
        self.named = [
            [(n, at + 1) for n, at in places if n < self.phrases and len(self.texts[n]) == at + 1
             and self.length[self.link[state]] <= at < self.length[state]]
            for state, places in enumerate(self.places)
        ]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.named[state] = sorted({*self.named[state], *self.named[self.link[state]]})

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.places.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the run of ``state`` and ``word``."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._new(self.length[state] + 1, dict(self.next[to]), self.link[to])
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._new(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """(state, length) of the longest known run that ends at each word."""
        state, length = 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def stretches(self, values: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """(first word, known words) of each stretch that can hold a phrase or a long match.

        Every two neighbours in a match stand side by side in some known text
        too, so all other words are passed over without a step of the automaton.
        """
        ids = np.minimum(np.searchsorted(self.vocabulary, values), len(self.vocabulary) - 1)
        known = self.vocabulary[ids] == values
        joined = known[:-1] & known[1:] & (text[:-1] == text[1:])
        joined[joined] = self.pairs[ids[:-1][joined], ids[1:][joined]]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        phrase = np.zeros(len(joined) + 1, np.int64)
        phrase[1:] = np.cumsum(joined & self.phrase_pairs[ids[:-1], ids[1:]])
        wanted = (ends - starts + 1 >= self.least) | (phrase[ends] > phrase[starts])
        for a, b in zip(starts[wanted].tolist(), ends[wanted].tolist(), strict=True):
            yield a, ids[a : b + 1].tolist()

    def spans(self, stretches: list[tuple[int, list[int]]]) -> list[dict]:
        """The licences in one text: places of phrases, and notices covered by chains of matches."""
        found, matches = [], {}
        for first, words in stretches:
            steps = list(self.statistics(words))
            for i, (state, length) in enumerate(steps):
                at = first + i
                for number, size in self.named[state]:
                    if size <= length:
                        found.append(_span(self.labels[number], True, at - size + 1, at, 1.0))
                longest = i + 1 == len(steps) or steps[i + 1][1] <= length
                if longest and length >= self.least:
                    for number, there in self.places[state]:
                        if number >= self.phrases:
                            matches.setdefault(number, []).append(Match(at - length + 1, at, there))
        for number, own in matches.items():
            size = len(self.texts[number])
            found += [_span(self.labels[number], False, a, b, covered / size) for a, b, covered in chains(own, size, LEAST_SHARE * size)]
        return sorted(found, key=lambda s: (s["first_word"], s["last_word"], s["label"], s["phrase"]))


def _span(label: str, phrase: bool, first: int, last: int, share: float) -> dict:
    return {"label": label, "phrase": phrase, "first_word": first, "last_word": last, "share": min(share, 1.0)}


def chains(matches: list[Match], size: int, least: float) -> list[tuple[int, int, int]]:
    """(first word, last word, words covered) of chains that cover ``least`` words of a notice of ``size`` words.

    A chain's matches follow each other in the text and in the notice, within
    twice the notice's length; words where two overlap count once.  Of chains
    that overlap the one that covers most is taken.
    """
    matches = sorted(set(matches), key=lambda m: (m.last, m.there))
    best: list[tuple[int, int]] = []  # (words covered, first word) of the best chain that ends with each match
    low = 0
    for i, m in enumerate(matches):
        own = (m.last - m.first + 1, -m.first)
        while matches[low].last < m.last - 2 * size:
            low += 1
        for j in range(low, i):
            before = matches[j]
            new = min(m.last - m.first + 1, m.last - before.last, m.there - before.there)
            if new > 0 and m.last + best[j][1] < 2 * size:
                own = max(own, (best[j][0] + new, best[j][1]))
        best.append(own)
    taken: list[tuple[int, int, int]] = []
    for (covered, first), m in sorted(zip(best, matches, strict=True), reverse=True):
        if covered < least:
            break
        at = bisect_left(taken, (-first, m.last, 0))
        if (at == 0 or taken[at - 1][1] < -first) and (at == len(taken) or taken[at][0] > m.last):
            insort(taken, (-first, m.last, covered))
    return taken


def licences(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """(doc_id, n_words, spans) of every document.

    A span names a licence and the words it covers, counted from 0: either a
    phrase that stands there whole, or a notice of which a large enough share
    is there in order.  ASCII letters are compared in lower case.  Null texts
    have no words; repeated rows give their own results.
    """
    known = documents.sparkSession.sparkContext.broadcast(Automaton(phrases, notices))
    kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()),
                               ("last_word", pa.int64()), ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = known.value
        for batch in slices(batches, "text"):
            words = split_words(pc.ascii_lower(batch.column("text")), WORD_BREAK)
            own: dict[int, list] = {}
            if len(words.starts) > 1:
                text = texts_of(words.firsts)
                for first, ids in automaton.stretches(word_hashes(words), text):
                    own.setdefault(int(text[first]), []).append((first - int(words.firsts[text[first]]), ids))
            spans = [automaton.spans(own[i]) if i in own else [] for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.firsts)), pa.array(spans, kind)], ["doc_id", "n_words", "spans"]
            )

    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(run, f"doc_id long, n_words long, spans array<{SPAN}>")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in every document: places of their names, and all labels found."""
    found = licences(read(spark, base_dir, "documents"))
    named = F.filter("spans", lambda s: s["phrase"])
    labels = [F.array_join(F.array_sort(F.array_distinct(F.transform(s, lambda x: x["label"]))), ",") for s in (named, F.col("spans"))]
    starts = F.transform(named, lambda s: s["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels[0].alias("base_labels"), labels[1].alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
