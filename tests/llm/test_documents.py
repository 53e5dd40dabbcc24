"""Operators on documents against brute-force answers on small, odd tables (all texts are made up)."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ticketlake.llm import benchmark_leaks, language, passages, quality, simhash, source_mixing, token_files
from ticketlake.llm.components import smallest_reachable
from ticketlake.llm.tables import join_groups, stored
from ticketlake.llm.text import split_words, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, _copy int, hash long"
BASE = [f"w{i * i % 97}x{i}" for i in range(400)]


def frame(spark, rows):
    """(doc_id, text, lang, source) rows plus columns whose names clash with internal ones."""
    return spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)


def texts():
    passage = " ".join(BASE[100:170])
    return [
        (1, " ".join(BASE[:90]), "en", "a"),
        (2, f"start of two {passage} and its end", "en", "a"),
        (3, f"{passage}\tthree goes on {' '.join(BASE[10:65])}", "fr", None),
        (4, " ".join(BASE[:90]), "fr", "b"),
        (5, " ".join(BASE[:90]), None, "b"),
        (6, None, "en", "b"),
        (7, "", "en", "c"),
        (8, " \n\t ", "en", "c"),
        (9, "Short text\x0bwith\x1csigns", "en", None),
        (10, " ".join(["again"] * 120), "en", "a"),
        (11, " ".join(["again"] * 60), "en", "a"),
        (None, passage, "en", "a"),
        (12, " ".join(BASE * 30), "en", "a"),
        (12, " ".join(BASE * 30), "en", "a"),
    ]


def test_words_and_their_hashes_match_a_regular_expression():
    rows = [t for _, t, _, _ in texts()] + ["é  ñ x", "a", None, "b a"]
    words = split_words(pa.array(rows))
    found = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends, strict=True)]
    assert found == [w for t in rows for w in WORD.findall(t or "")]
    hashes = dict(zip(found, word_hashes(words).tolist(), strict=True))
    assert len(set(hashes.values())) == len(hashes)
    assert all(hashes[w] == h for w, h in zip(found, word_hashes(words).tolist(), strict=True))


def test_repeated_passages(spark):
    rows, size = texts(), 50
    first = {}
    for doc, text, _, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i : i + size]), doc)
    want = []
    for doc, text, _, _ in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            if doc is not None and first[tuple(words[i : i + size])] < doc:
                gone[i : i + size] = [True] * size
        want.append((doc, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    got = [tuple(r) for r in passages.without_repeats(frame(spark, rows), size).collect()]
    assert Counter(got) == Counter(want)
    assert sum(r[2] for r in want) > 200


def test_simhash_groups(spark):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0

    rows = [r for r in texts() if r[0] is not None]
    near = " ".join(BASE * 30 + ["other"])
    rows.append((13, near, "en", "a"))
    prints = [(doc, fingerprint(text)) for doc, text, _, _ in rows]
    root = {doc: doc for doc, _ in prints}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    got = [(r[0], r[1] % 2**64, r[2]) for r in simhash.near_documents(frame(spark, rows)).collect()]
    assert Counter(got) == Counter((doc, x, root[doc]) for doc, x in prints)
    kept = simhash.one_of_each(frame(spark, rows)).select("doc_id").distinct().collect()
    assert {r[0] for r in kept} == set(root.values())


def test_documents_without_an_id_stay(spark):
    rows = [(None, "one text", None, None), (None, None, None, None), (3, "one text", None, None), (4, "One Text", None, None)]
    kept = simhash.one_of_each(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {None: 2, 3: 1}


@pytest.mark.parametrize("bits", [0, 1, 3, 4, 7])
def test_close_fingerprints_always_share_a_bucket(bits):
    rng = np.random.default_rng(bits)
    a = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, bits + 1), replace=False)) for _ in a]
    b = a ^ np.array(flips, np.uint64)
    for x, y in zip(a, b, strict=True):
        (p, _), (q, _) = (simhash.ring_keys(np.array([v]), bits) for v in (x, y))
        shared = np.intersect1d(p, q)
        start = (shared >> np.uint64(simhash.START_SHIFT)).astype(np.int64)
        assert simhash.close(np.full(len(shared), x), np.full(len(shared), y), start, bits).any()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20, 60)] + [(100, 100 + i) for i in range(1, 50)] + [(5, 5), (None, 3)]
    found = {r[0]: r[1] for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 20 for i in range(21, 61)} | {100 + i: 100 for i in range(1, 50)}


def test_benchmark_leaks_survive_substitutions(spark):
    item = BASE[200:230]
    changed = [w if i % 7 else "swapped" for i, w in enumerate(item)]
    half = item[:15] + ["different"] * 15
    docs = [(1, "before " + " ".join(item).upper() + " after", "en", "a"), (2, " ".join(changed), "en", "a"),
            (3, " ".join(half), "en", "a"), (4, None, "en", "a"), (None, " ".join(item), "en", "a"),
            (5, "tiny item here", "en", "a"), (6, "", None, None)]
    items = [(10, " ".join(item)), (11, "tiny item here"), (12, None), (13, ""), (10, " ".join(item))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = Counter((r[0], r[1]) for r in benchmark_leaks.leaks(frame(spark, docs), benchmark).collect())
    assert got == {(1, 10): 2, (2, 10): 2, (None, 10): 2, (5, 11): 1}
    clean = benchmark_leaks.without_leaks(frame(spark, docs), benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 6]
    assert benchmark_leaks.leaks(frame(spark, docs), benchmark.limit(0)).count() == 0


def test_items_are_found_in_any_script_and_at_any_length(spark):
    sentences = ["Η ΟΔΟΣ ΤΗΣ ΣΟΦΙΑΣ είναι ο λόγος του ΣΩΚΡΑΤΗΣ", "İstanbul'da IŞIK ve ısı çok güzel bir şehir", "Straße GROẞE Übung Äpfel und Öl im Haus",
                 "ДОБРЫЙ день всем Людям на этой земле", "ǅungla ﬁne ÅNGSTRÖM Kelvin ΐ ŉ one two three", "人工 智能 模型 训练 数据 质量 很 重要"]
    rng, items, docs, changed = np.random.default_rng(7), [], [], []
    for i, sentence in enumerate(sentences):
        items.append((i, sentence))
        docs += [(i, f"Before {sentence} after", None, None), (100 + i, sentence.replace(" ", "\n"), None, None)]
    for length in range(5, 41):
        words = [f"k{length}n{i}" for i in range(length)]
        items.append((length + 1000, " ".join(words)))
        for k in range(20):
            gone = rng.choice(length, length // 5, replace=False)
            text = " ".join("other" if i in gone else w for i, w in enumerate(words))
            docs.append((10_000 * length + k, f"some words {text} and more", None, None))
            changed.append((10_000 * length + k, length + 1000))
    benchmark = spark.createDataFrame([*items, (9999, "more"), (9998, "and more")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.leaks(frame(spark, docs), benchmark).collect()}
    assert found >= {(n + i, i) for i in range(len(sentences)) for n in (0, 100)}
    for length in range(5, 41):
        own = [pair for pair in changed if pair[1] == length + 1000]
        assert len(found.intersection(own)) >= 0.9 * len(own)
    assert not {item for _, item in found} & {9998, 9999}  # too short to tell anything
    assert benchmark_leaks.leaks(frame(spark, docs).limit(0), benchmark).count() == 0


def test_texts_that_share_an_id_keep_what_is_their_own(spark):
    rows = [(1, " ".join(BASE[:80]), None, None), (2, " ".join(BASE[:80]), None, None), (2, " ".join(BASE[100:180]), None, None),
            (3, " ".join(BASE[:80]), None, None), (3, None, None, None)]
    got = Counter((r["doc_id"], r["n_words"], r["n_removed"]) for r in passages.without_repeats(frame(spark, rows)).collect())
    assert got == Counter([(1, 80, 0), (2, 80, 80), (2, 80, 0), (3, 80, 80), (3, 0, 0)])


def test_rows_of_a_large_group_are_spread(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, 7, if(id % 50 = 1, null, id)) as k")
    groups = stored(rows.where("k is not null").groupBy("k").agg(F.count("*").alias("size"), F.min("id").alias("low")), "groups")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined = join_groups(rows, groups, ["k"], "size", "id")
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert joined.where("low is distinct from if(k = 7, 0, k)").count() == 0 and sum(tasks) == 20_000
        assert max(tasks) < 2 * 20_000 / len(tasks)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_source_mixing_meets_targets(spark):
    sizes = {"a": 3000, "b": 3000, "c": 60, "é": 2000, None: 500}
    docs = [(i * 10 + k, source, size // 10) for k, (source, size) in enumerate(sizes.items()) for i in range(10)]
    docs.append((99, "a", 0))
    table = spark.createDataFrame(docs, "doc_id long, source string, size long")
    rows = source_mixing.mix(table, block_tokens=8, shard_documents=3).collect()
    assert len(rows) == len(docs) and all(r["taken"] <= 3 * r["size"] for r in rows)
    weights = dict(zip(sorted(x for x in sizes if x) + [None], [1, 2, 3, 1, 2], strict=True))
    open_, left, target = dict(sizes), sum(sizes.values()), {}
    while True:
        rate = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if rate * weights[s] > 3 * sizes[s]]
        if not full:
            break
        for s in full:
            target[s] = 3 * open_.pop(s)
            left -= target[s]
    target |= {s: rate * weights[s] for s in open_}
    for source in sizes:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target[source])
        assert sum(r["taken"] for r in own) == pytest.approx(target[source], abs=12)
    assert Counter(rows) == Counter(source_mixing.mix(table, block_tokens=8, shard_documents=3).collect())


def test_seats_go_to_the_highest_quotients(spark):
    votes = [5300, 2400, 2200, 100, 37, 0, 2200]
    for seats in (1, 7, 10, 101):
        given = [0] * len(votes)
        for _ in range(seats):
            given[max(range(len(votes)), key=lambda i: (votes[i] / (2 * given[i] + 1), votes[i], -i))] += 1
        table = spark.createDataFrame([(i, v, seats) for i, v in enumerate(votes)], "party long, votes long, seats long")
        assert {r["party"]: r["quota"] for r in source_mixing.apportion(table, "votes", "seats").collect()} == dict(enumerate(given))


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    model = os.path.join(os.environ["TOKENIZER_DIR"], token_files.MODEL)
    # Made-up texts with control strings, contractions, other scripts and combining marks.
    odd = ["It's DON'T 'S", "a<|endoftext|> <|ENDOFTEXT|>b", "É×÷ß Þ éx ΣΑΣ", "A\x1cB\x85C", "1234a5 ..!!a,b|c", "日本 👍🏽 İs"]
    rows = [r for r in texts() if r[0] is not None] + [(20 + i, t, None, None) for i, t in enumerate(odd)]
    token_files.write_tokens(frame(spark, rows), f"{scratch}/files", model)
    back = token_files.read_tokens(spark, f"{scratch}/files").orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(model), 0
    for (doc, text, _, _), row in zip(sorted(rows, key=lambda r: r[0]), back, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc, at, ids)
        at += len(ids)


def test_tokenizers_that_keep_white_space_are_refused(scratch):
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel

    Tokenizer(WordLevel({"some words": 0, "?": 1}, unk_token="?")).save(f"{scratch}/whole_texts.json")
    with pytest.raises(ValueError, match="white space"):
        token_files.PieceTokenizer(f"{scratch}/whole_texts.json")


def test_code_lengths_are_the_best_within_the_limit():
    import heapq

    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    heap, cost = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    assert (token_files.code_lengths(counts, 20) * counts).sum() == cost
    short = token_files.code_lengths(counts, 4)
    assert short.max() == 4 and (0.5**short).sum() <= 1


def test_quality_on_held_out_documents(spark):
    rng = np.random.default_rng(1)
    good = [" ".join(rng.choice(BASE, rng.integers(5, 80))) + "." for _ in range(120)]
    rows = [(i, t if i % 4 else t.upper().replace(" ", "!! "), None, None) for i, t in enumerate(good)]
    docs = frame(spark, [*rows, (500, None, None, None), (501, "", None, None)])
    labels = [(i, int(i % 4 > 0)) for i in range(80)] + [(3, None), (900, 1)]
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r[0]: r[1] for r in quality.scored(docs, model).collect()}
    assert len(scores) == 122 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= quality.KEEP_FROM) == (i % 4 > 0) for i in range(80, 120))
    kept = {r["doc_id"] for r in quality.good_documents(docs, model).collect()}
    assert kept == {i for i, s in scores.items() if s >= quality.KEEP_FROM}


def test_quality_of_texts_that_differ_only_in_their_words(spark):
    rng, rows = np.random.default_rng(8), []
    kinds = [[f"{a}{b}{c}" for a in "bdgk" for b in vowels for c in "lmnrst"] for vowels in ("ae", "io")]  # alike in all but letters
    for i in range(400):
        rows.append((i, " ".join(rng.choice(kinds[i % 2], 60)) + ".", None, None))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    model = quality.train(frame(spark, rows), labels)
    found = quality.scored(frame(spark, [*rows[200:], rows[399]]), model).collect()
    assert np.mean([(r["score"] >= quality.KEEP_FROM) == r["doc_id"] % 2 for r in found]) > 0.95
    assert len({r["score"] for r in found if r["doc_id"] == 399}) == 1 and len(found) == 201


def test_quality_features_are_taken_before_the_join(spark):
    docs = frame(spark, [(i, f"text {i} " * 50, "en", "a") for i in range(20)])
    found = quality.labelled_features(docs, spark.createDataFrame([(i, i % 2) for i in range(5, 30)], "doc_id long, quality int"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("MapInArrow")  # so the texts themselves are not shuffled
    assert found.count() == 15


def test_quality_learns_from_every_labelled_document(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(BASE, rng.integers(5, 60))) + "." for _ in range(9_000)]
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! "), None, None) for i, t in enumerate(texts)]
    docs, labels = frame(spark, rows), spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(9_000)], "doc_id long, quality int")
    assert quality.labelled_features(docs, labels).count() == 9_000
    model = quality.train(docs, labels)
    words = np.log1p([len(t.split()) for t in texts])
    assert np.isclose(model.center[0], words.mean(), atol=1e-5) and np.isclose(model.scale[0], words.std(), atol=1e-4)
    found = quality.scored(docs, model).where(f"score >= {quality.KEEP_FROM}").collect()
    assert {r["doc_id"] for r in found} == {i for i in range(9_000) if i % 3}


def test_languages_on_held_out_documents(spark):
    parts = {"aa": "tha ing ed ly", "ab": "tha ung er lich", "ba": "ción ado que los", "bb": "ção ado que dos"}
    rng, rows = np.random.default_rng(2), []
    for i in range(240):
        lang = list(parts)[i % 4]
        text = " ".join("".join(rng.choice(parts[lang].split(), 2)) for _ in range(25))
        rows.append((i, text, lang, None))
    model = language.train(frame(spark, rows[:160]))
    docs = frame(spark, [*rows[160:], (900, None, "aa", None), (901, "12 !?", "aa", None), (902, "", None, None)])
    found = {r[0]: (r[1], r[2]) for r in language.predicted(docs, model).collect()}
    assert all(found[i][0] == language.UNKNOWN for i in (900, 901, 902))
    assert np.mean([found[i][0] == lang for i, _, lang, _ in rows[160:]]) > 0.95
    assert all(0 <= s <= 1 for _, s in found.values())


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, texts()).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    sized = none.selectExpr("doc_id", "source", "0L as size")
    for result in (
        passages.without_repeats(none), simhash.near_documents(none), source_mixing.mix(sized),
        source_mixing.mixed_documents(none), token_files.tokens_of(none),
        quality.scored(none, quality.train(none, labels)), language.predicted(none, language.train(none)),
    ):
        assert result.count() == 0


def test_mixed_documents_keep_their_columns(spark):
    docs = frame(spark, texts())
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r["doc_id"] for r in mixed.collect()} <= {r[0] for r in texts()}
