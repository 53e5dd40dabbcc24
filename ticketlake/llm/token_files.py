"""Token-id files: canonical length-limited Huffman codes with bit-offset checkpoints."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ticketlake.llm.tables import read
from ticketlake.llm.text import Words, slices, split_words, utf8, word_hashes
from ticketlake.session import new_work_dir

MODEL = "word_bpe_49k.json"
END_ID = 1
LONGEST_CODE = 20
BLOCK_IDS = 512
KEPT_PIECES = 1_500_000
SLOT_BITS = 22
FILES = "part int, part_start long, doc_id long, n_tokens long, checkpoints array<long>, bits binary"

_LETTER, _DIGIT, _SYMBOL, _OTHER = range(1, 5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x21:0x7F] = _SYMBOL
_KIND[0x30:0x3A] = _DIGIT
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[ord("'")] = _OTHER  # may begin a contraction
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _byte_letters() -> dict[int, str]:
    """Byte-level models write each byte as a visible character: itself, or the next from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


def pieces(column: pa.Array) -> tuple[Words, np.ndarray]:
    """(the units that the model encodes on their own, whether each is plain).

    Words of ASCII and the accented letters U+00C0 to U+00FF are lower-cased
    and cut into runs of letters, single digits and runs of symbols.  Any other
    word stays whole and as it is, for the tokenizer's own rules.
    """
    data, bounds = utf8(column)
    words = split_words(column)
    kinds, lower = _KIND[data], _LOWER[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    second = data[lead + 1]
    lead = lead[(second >= 0x80) & (second != 0x97) & (second != 0xB7)]
    kinds[lead] = kinds[lead + 1] = _LETTER
    capital = lead[data[lead + 1] < 0x9F] + 1
    lower[capital] += 0x20
    kinds[np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))] = _OTHER  # may begin a special token
    others = np.concatenate([[0], np.cumsum(kinds == _OTHER)])
    whole = others[words.ends] > others[words.starts]
    begins = np.ones(len(data), bool)
    begins[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.starts] += 1
    edge[words.ends] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    if whole.any():
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, words.starts[whole], 1)
        np.add.at(edge, words.ends[whole], -1)
        kept = np.cumsum(edge[:-1]) > 0
        lower[kept] = data[kept]
        begins[kept] = False
    begins &= inside
    begins[words.starts] = True
    starts = np.flatnonzero(begins)
    word = np.searchsorted(words.starts, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), words.ends[word])
    return Words(lower, starts, ends, np.searchsorted(starts, bounds)), ~whole[word]


class PieceTokenizer:
    """Token ids of texts, with every distinct piece tokenised once while it is remembered.

    For models that drop white space and lower-case their input, so that a
    text's ids are those of its pieces in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.letters = Tokenizer.from_file(path), _byte_letters()
        if self.ids(b" Some  WORDS\n", False) != self.ids(b"some words", False):
            raise ValueError(f"{path} keeps case or white space; texts can't be cut into words for it")
        self.forget()

    def forget(self, room: int = KEPT_PIECES) -> None:
        self.slots = np.full(1 << SLOT_BITS, -1, np.int32)
        self.hashes = np.zeros(room, np.uint64)
        self.starts, self.sizes = np.zeros((2, room), np.int64)
        self.flat, self.count = np.zeros(0, np.uint32), 0
        self.crowded: dict[int, int] = {}  # pieces whose slot another one holds

    def ids(self, piece: bytes, plain: bool) -> list[int]:
        if plain:
            return [t.id for t in self.tokenizer.model.tokenize(piece.decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids

    def learn(self, hashes: np.ndarray, found: list[list[int]]) -> np.ndarray:
        """Remember pieces; returns their entries."""
        entries = np.arange(self.count, self.count + len(found))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.hashes[entries], self.sizes[entries] = hashes, sizes
        self.starts[entries] = np.cumsum(sizes) - sizes + len(self.flat)
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        self.count += len(found)
        slot = hashes >> np.uint64(64 - SLOT_BITS)
        free = self.slots[slot] < 0
        self.slots[slot[free]] = entries[free]
        lost = self.slots[slot] != entries
        self.crowded.update(zip(hashes[lost].tolist(), entries[lost].tolist(), strict=True))
        return entries

    def entries(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(entry of every piece of all texts, bounds of each text); entries hold until the next call."""
        parts, plain = pieces(column)
        hashes = word_hashes(parts) + plain.astype(np.uint64)
        entry = self.slots[hashes >> np.uint64(64 - SLOT_BITS)]
        at = np.flatnonzero((entry < 0) | (self.hashes[entry] != hashes))
        if len(at):
            missed, first, which = np.unique(hashes[at], return_index=True, return_inverse=True)
            if self.count + len(missed) > len(self.hashes):
                self.forget(max(KEPT_PIECES, 2 * len(np.unique(hashes))))
                return self.entries(column)
            known = np.array([self.crowded.get(h, -1) for h in missed.tolist()], np.int64)
            new, first = known < 0, at[first]
            spans = zip(parts.starts[first[new]].tolist(), parts.ends[first[new]].tolist(), plain[first[new]].tolist(), strict=True)
            known[new] = self.learn(missed[new], [self.ids(parts.data[a:b].tobytes(), p) for a, b, p in spans])
            entry[at] = known[which]
        return entry, parts.firsts

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids per text), without end ids."""
        entry, firsts = self.entries(column)
        lengths = self.sizes[entry]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.flat[np.arange(totals[-1]) + np.repeat(self.starts[entry] - totals[:-1], lengths)]
        return ids, np.diff(totals[firsts])

    def counts(self, column: pa.Array) -> np.ndarray:
        """How often each id occurs in all texts."""
        entry, _ = self.entries(column)
        times = np.bincount(entry)
        met = np.flatnonzero(times)
        lengths = self.sizes[met]
        at = np.arange(lengths.sum()) + np.repeat(self.starts[met] - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(self.flat[at], np.repeat(times[met], lengths)).astype(np.int64)


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per Python worker; its remembered pieces serve all later tasks."""
    return PieceTokenizer(path)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Best code lengths up to ``longest`` bits for symbols with ``counts`` (package-merge)."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols don't fit in codes of {longest} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights, packages, levels = counts[order].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(longest):
        both = np.concatenate([weights, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank >= n)
        packages = both[rank][: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for packed in reversed(levels):
        packs = int(packed[:take].sum())
        lengths[: take - packs] += 1
        take = 2 * packs
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook(NamedTuple):
    """Canonical codes: ordered by length, then id, each follows the one before."""

    ids: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, lengths: np.ndarray) -> Codebook:
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        room = np.int64(1) << (LONGEST_CODE - lengths)
        return cls(ids, lengths, (np.cumsum(room) - room) >> (LONGEST_CODE - lengths))

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        codes, lengths = np.zeros((2, int(self.ids.max(initial=0)) + 1), np.int64)
        codes[self.ids], lengths[self.ids] = self.codes, self.lengths
        return codes, lengths

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length for every possible next LONGEST_CODE bits."""
        room = np.int64(1) << (LONGEST_CODE - self.lengths)
        ids, lengths = np.zeros(1 << LONGEST_CODE, np.uint32), np.zeros(1 << LONGEST_CODE, np.uint8)
        ids[: room.sum()], lengths[: room.sum()] = np.repeat(self.ids, room), np.repeat(self.lengths, room)
        return ids, lengths


def pack(ids: np.ndarray, counts: np.ndarray, codes: np.ndarray, lengths: np.ndarray):
    """(bytes, byte bounds per document, bit offset of each id in its document)."""
    code, size = codes[ids], lengths[ids]
    total = np.concatenate([[0], np.cumsum(size)])
    firsts = np.concatenate([[0], np.cumsum(counts)])
    bounds = np.concatenate([[0], np.cumsum(-(-np.diff(total[firsts]) // 8))])
    within = total[:-1] - np.repeat(total[firsts[:-1]], counts)
    at = within + np.repeat(bounds[:-1] * 8, counts)
    value = code << (64 - (at & 31) - size)
    word, count = at >> 5, int(bounds[-1] // 4 + 2)
    high = (value >> 32) & 0xFFFFFFFF
    summed = np.bincount(word, high, count) + np.bincount(word + 1, value & 0xFFFFFFFF, count)  # no two codes overlap
    return summed.astype(">u4").tobytes()[: bounds[-1]], bounds, within


def unpack(bits: np.ndarray, at: np.ndarray, counts: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Ids of all blocks in a row; block i starts at bit ``at[i]`` and has ``counts[i]`` ids.

    Blocks don't depend on each other, so each step decodes the next id of every block.
    """
    padded = np.concatenate([bits, np.zeros(8, np.uint8)])
    windows = np.ndarray((len(padded) - 3,), ">u4", padded, strides=(1,))
    ids, lengths = table
    out, to = np.empty(int(counts.sum()), np.uint32), np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    at, to, left = at[order], to[order], counts[order]
    for step in range(int(counts.max(initial=0))):
        alive = int(np.searchsorted(-left, -step))
        at, to = at[:alive], to[:alive]
        look = (windows[at >> 3].astype(np.int64) >> (32 - LONGEST_CODE - (at & 7))) & ((1 << LONGEST_CODE) - 1)
        out[to + step] = ids[look]
        at = at + lengths[look]
    return out


def token_counts(documents: DataFrame, model: str, end_id: int = END_ID) -> DataFrame:
    """(id, n) over all documents; each task sends one row per id that it met."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(end_id + 1, np.int64)
        for batch in slices(batches, "text"):
            seen = piece_tokenizer(model).counts(batch.column("text"))
            total = np.pad(total, (0, max(0, len(seen) - len(total))))
            total[: len(seen)] += seen
            total[end_id] += batch.num_rows
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["id", "n"])

    return documents.select("text").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_tokens(documents: DataFrame, path: str, model: str, end_id: int = END_ID) -> None:
    """Write the token ids of whole texts under ``path`` in ascending doc_id order.

    A first pass counts ids over all documents; from the counts come canonical
    Huffman codes of at most LONGEST_CODE bits, saved as one length per id (the
    vocabulary bounds that table).  Each row of the token files is one
    document: its codes, and the bit offset of every block of BLOCK_IDS ids, so
    that blocks can be decoded apart.  ``part`` and ``part_start`` place it:
    ids before it in its file, files being in order.

    ``model`` is a tokenizer file that every executor can open, for a model
    that drops white space.  Null texts are empty and hold the end id only;
    rows that share a doc_id follow each other, ordered by text; null doc_ids
    come first; other columns are ignored.
    """
    spark = documents.sparkSession
    counts = token_counts(documents, model, end_id).toPandas()
    ids = counts["id"].to_numpy(np.int64)
    book = Codebook.of(ids, code_lengths(counts["n"].to_numpy(np.int64)))
    rows = [(int(i), int(n)) for i, n in zip(book.ids, book.lengths, strict=True)]
    spark.createDataFrame(rows, "id long, length long").coalesce(1).write.parquet(f"{path}/codebook")
    coder = spark.sparkContext.broadcast(book)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, lengths = coder.value.encoder()
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, counts = with_end(*piece_tokenizer(model).encode(batch.column("text")), end_id)
            bits, bounds, within = pack(ids, counts, codes, lengths)
            firsts = np.cumsum(counts) - counts
            blocks = -(-counts // BLOCK_IDS)
            block_starts = np.concatenate([[0], np.cumsum(blocks)]).astype(np.int32)
            nth = np.arange(block_starts[-1]) - np.repeat(block_starts[:-1], blocks)
            checkpoints = within[np.repeat(firsts, blocks) + nth * BLOCK_IDS].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(counts), part, np.int32)), pa.array(before + firsts), batch.column("doc_id"),
                    pa.array(counts), pa.ListArray.from_arrays(pa.array(block_starts), pa.array(checkpoints)),
                    pa.array([bits[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                ],
                [c.split()[0] for c in FILES.split(", ")],
            )
            before += int(counts.sum())

    ordered = documents.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, FILES).write.parquet(f"{path}/tokens")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in token files.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the
    ids of all documents before it.
    """
    lengths = spark.read.parquet(f"{path}/codebook").toPandas()
    book = Codebook.of(lengths["id"].to_numpy(np.int64), lengths["length"].to_numpy(np.int64))
    coder = spark.sparkContext.broadcast(book)
    files = spark.read.schema(FILES).parquet(f"{path}/tokens")
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    earlier = W.partitionBy(F.lit(0)).orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    placed = files.join(F.broadcast(offsets), "part")  # one row per written file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = coder.value.decoder()
        for batch in slices(batches, "bits"):
            sizes, checkpoints = batch.column("n_tokens").to_numpy(), batch.column("checkpoints")
            blocks = np.diff(np.asarray(checkpoints.offsets))
            joined = b"".join(batch.column("bits").to_pylist())
            lengths = np.fromiter((len(b.as_buffer()) for b in batch.column("bits")), np.int64, len(sizes))
            at = np.repeat((np.cumsum(lengths) - lengths) * 8, blocks) + checkpoints.flatten().to_numpy()
            counts = np.full(len(at), BLOCK_IDS, np.int64)
            counts[np.cumsum(blocks) - 1] = (sizes - 1) % BLOCK_IDS + 1
            ids = unpack(np.frombuffer(joined, np.uint8), at, counts, table)
            ends = np.cumsum(sizes).tolist()
            texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip([0, *ends], ends, strict=False)]
            start = batch.column("offset").to_numpy() + batch.column("part_start").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(start), pa.array(texts, pa.binary())], ["doc_id", "start", "ids"]
            )

    return placed.select("doc_id", "part_start", "offset", "n_tokens", "checkpoints", "bits").mapInArrow(
        run, "doc_id long, start long, ids binary"
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and place and check each one."""
    return tokens_of(read(spark, base_dir, "documents"))


def tokens_of(documents: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) as read back from new token files of ``documents``.

    ``model`` defaults to the word model in the folder that TOKENIZER_DIR names.
    """
    path = new_work_dir(documents.sparkSession, "tokens")
    write_tokens(documents, path, model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    back = read_tokens(documents.sparkSession, path)
    return back.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
