"""Merkle manifests, licence scans and conversation repair against brute-force answers (all inputs are made up)."""

import itertools
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from ticketlake.llm import licences, merkle, repair
from ticketlake.llm.licence_texts import NOTICES, PHRASES


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climbed(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """(root, digests beside each node's way up)."""
    groups, beside = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    beside[leaf] += [nodes[j] for j in run if j != i]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
        groups = [[leaf for i in run for leaf in groups[i]] for run in runs]
    return nodes[0], beside


@pytest.mark.parametrize("fanout,levels", [(2, 8), (2, 2), (3, 1)])
def test_manifest_proves_each_row(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(merkle, "RECORD_LEVELS", levels)
    sizes = {None: 3, "a": 37, "b": 1, "é": 16, "z": 2}
    rows = [(i if i % 9 else None, lang, f"text {i // 3}") for lang, n in sizes.items() for i in range(n)]
    rows += [(5, "a", "text 1")] * 2 + [(None, None, None)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, lang string, text string, tree int, rank int")
    leaves = docs.withColumn("leaf", merkle.leaf_digest("doc_id", "lang", "text"))
    found = merkle.proofs(merkle.manifest(leaves, "lang", ["doc_id"], fanout))
    found = found.select("doc_id", "lang", "leaf", "subroot", "root", merkle.siblings("path"), merkle.folded("leaf", "path"))

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[1], []).append((row[0], leaf(row)))
    tops = {lang: climbed([x for _, x in own], fanout) for lang, own in trees.items()}
    root, above = climbed([top for top, _ in tops.values()], fanout)
    want = Counter(
        (doc, lang, own, tops[lang][0], root, "".join(beside + above[number]), root)
        for number, (lang, members) in enumerate(trees.items())
        for (doc, own), beside in zip(members, tops[lang][1], strict=True)
    )
    assert Counter(map(tuple, found.collect())) == want


def test_manifest_of_chosen_rows_and_of_none(spark):
    docs = spark.createDataFrame([(i, "x", str(i)) for i in range(300)], "doc_id long, lang string, text string")
    leaves = docs.select("doc_id", "lang", merkle.leaf_digest("doc_id", "text").alias("leaf"))
    whole = merkle.manifest(leaves, "lang", ["doc_id"])
    some = merkle.proofs(whole, whole.leaves.where("doc_id in (0, 255, 256, 299)"))
    rows = some.select("doc_id", "root", merkle.folded("leaf", "path").alias("own"), merkle.folded("root", "path").alias("other")).collect()
    assert {r["doc_id"] for r in rows} == {0, 255, 256, 299}
    assert all(r["own"] == r["root"] != r["other"] for r in rows)
    assert merkle.proofs(merkle.manifest(leaves.limit(0), "lang", ["doc_id"])).count() == 0


def test_longest_known_run_at_each_word():
    rng = random.Random(4)
    for _ in range(30):
        texts = [" ".join(rng.choices("abc", k=rng.randint(2, 9))) for _ in range(3)]
        automaton = licences.Automaton({texts[0]: "p"}, [("n", t) for t in texts[1:]], least=2)
        known = {tuple(t[i:j]) for t in automaton.texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        words = rng.choices(range(len(automaton.vocabulary)), k=40)
        for i, (state, length) in enumerate(automaton.statistics(words)):
            assert length == max((n for n in range(1, i + 2) if tuple(words[i + 1 - n : i + 1]) in known), default=0)
            run = words[i + 1 - length : i + 1]
            places = {(n, e) for n, t in enumerate(automaton.texts) for e in range(len(t)) if length and t[max(e + 1 - length, 0) : e + 1] == run}
            assert set(automaton.places[state]) == places
            phrase = automaton.texts[0]
            assert bool([n for n, size in automaton.named[state] if size <= length]) == (words[max(i + 1 - len(phrase), 0) : i + 1] == phrase)


def test_licences(spark):
    mit = dict(NOTICES)["mit"]
    words = mit.split()
    changed = " ".join("other" if i % 12 == 5 else w for i, w in enumerate(words))
    texts = {
        1: "Released under the MIT-License; see CC  BY\nand the mit licensed", 2: mit.upper(), 3: f"# {changed} end", 4: None, 5: "", 6: "mit",
        7: " ".join(words[:20]), 8: "GNU General Public License, Apache License. " * 3, 9: f"{mit} {'word ' * 500} {mit}", 10: "Émit license cc by",
        11: "the software " * 3000,
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in [*texts.items(), (1, texts[1]), (None, "cc by")]], "doc_id long, text string, spans int")
    rows = licences.licences(docs).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter([*texts, 1, None])
    for row in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts.get(row["doc_id"], "cc by") or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        want = [(label, i, i + len(p.split()) - 1) for p, label in PHRASES.items() for i in range(len(found)) if found[i : i + len(p.split())] == p.split()]
        assert row["n_words"] == len(found)
        assert Counter((s["label"], s["first_word"], s["last_word"]) for s in row["spans"] if s["phrase"]) == Counter(want)
    quoted = {r["doc_id"]: [s for s in r["spans"] if not s["phrase"]] for r in rows}
    count = len(re.findall(r"\w+", mit))
    assert [(s["label"], s["first_word"], s["last_word"], s["share"]) for s in quoted[2]] == [("mit", 0, count - 1, 1.0)]
    assert [s["label"] for s in quoted[3]] == ["mit"] and 0.6 < quoted[3][0]["share"] < 1
    assert [s["first_word"] for s in quoted[9]] == [0, count + 500]
    assert not any(quoted[i] for i in (1, 4, 5, 6, 7, 8, 10, 11))
    assert licences.licences(docs.limit(0)).count() == 0


def cheapest(facts):
    """All repairs with up to two turns inserted at a place; the cheapest, then the first by its letters."""
    inserts = [(5 * len(said), "I" * len(said), said) for said in ("", "u", "a", "ua", "au")]
    choices = []
    for initial, fault in facts:
        own = [(2, "D", "")]
        if fault in (None, "truncated"):
            more = 5 if fault else 0
            own += [(more, "K", initial if initial in "sua" and initial else "?"), (1 + more, "R", "u"), (1 + more, "R", "a")]
        choices += [inserts, own]
    best = None
    for picks in itertools.product(*choices, inserts):
        if re.fullmatch("(s?(ua)+)?", "".join(p[2] for p in picks)):
            one = (sum(p[0] for p in picks), "".join(p[1] for p in picks))
            best = one if best is None else min(best, one)
    return best


def test_cheapest_edits():
    rng = np.random.default_rng(5)
    for size in (0, 1, 2, 2, *[3] * 25):
        facts = [repair.Fact(str(rng.choice(["s", "u", "a", "a", "u", "t", ""])), rng.choice([None, None, None, "truncated", "blank"])) for _ in range(size)]
        assert repair.cheapest_edits(facts)[:2] == cheapest(facts)
    long = [repair.Fact("ua"[i % 7 % 2], None if i % 5 else "truncated") for i in range(20_000)]
    assert repair.cheapest_edits(long)[0] > 0


def test_repaired_conversations(spark, monkeypatch):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Hello! "),
        (2, 0, "assistant", "Yes."), (2, None, "user", "So?"), (2, 1, "tool", "cut"), (2, 2, None, None),
        (3, 0, "user", " \t"), (None, 3, "user", "One."), (None, 4, "assistant", "Two."), (4, 0, "user", "Why?"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9, None)], "conv_id long")
    for batch in (repair.BATCH_ROWS, 1):
        monkeypatch.setattr(repair, "BATCH_ROWS", batch)
        turns = repair.repaired_turns(table)
        found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_reports(turns, ids).collect()}
        assert found == {
            1: (2, 0, 1, 0, 1, 2, "KKDK", digest("system:Be kind.\nuser:Hi.\nassistant:Hello! ")),
            2: (0, 1, 0, 1, 2, 4, "KKDD", digest("user:So?\nassistant:Yes.")),
            3: (0, 1, 0, 0, 0, 2, "D", digest("")),
            4: (0, 0, 0, 0, 0, 2, "D", digest("")),
            9: (0, 0, 0, 0, 0, 0, "", digest("")),
            None: (0, 0, 0, 0, 0, 0, "KK", digest("user:One.\nassistant:Two.")),
        }
        assert Counter(r["edit"] for r in turns.collect()) == {"K": 7, "D": 5}
    assert repair.repair_reports(repair.repaired_turns(table.limit(0))).count() == 0
