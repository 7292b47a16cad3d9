"""Phrase collocations, quality rules and the conversation trie against plain
Python versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodwire.llm import collocations as C
from moodwire.llm import turn_trie as T
from moodwire.llm.quality_rules import COUNTS, FALLING, FEATURES, BoostedTrees, judge_quality, statistics

WORD = r"[^\x20\x09-\x0D]+"


def plain_collocations(rows, min_count, longest, top):
    freq, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        small = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            freq.update((lang, tuple(words[i:i + k])) for i in range(len(words)) for k in range(1, longest + 1) if i + k <= len(words))
    found, around = [], Counter()
    frequent = {p: a for p, a in freq.items() if len(p[1]) > 1 and a >= min_count}
    for (lang, p), a in frequent.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                around[lang, p[i:i + k]] = max(a, around[lang, p[i:i + k]])
    for (lang, p), a in frequent.items():
        if around[lang, p] < a:
            score, k = min((1000 * a * total[lang] // (freq[lang, p[:k]] * freq[lang, p[k:]]), k) for k in range(1, len(p)))
            found.append((lang, -score, -a, " ".join(p).encode(), freq[lang, p[:k]], freq[lang, p[k:]], total[lang]))
    out = []
    for lang in total:
        best = sorted(x for x in found if x[0] == lang)[:top]
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (_, s, a, p, left, right, n) in enumerate(best)]
    return sorted(out)


def test_collocations(spark):
    rng = random.Random(1)
    words = ["a", "b", "New", "york", "city", "é", "É", "x" * 50, "the", "the", "the"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(40))) + rng.choice([". ", ",", "\n", ""]) + "new York City hall", rng.choice(["en", "fr", None, "und"]))
            for _ in range(300)]
    rows += [(None, "en"), ("", None), ("  \t ", "de"), ("the the. " * 500, "en"), (rows[0][0], "en"), (rows[0][0], "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumns({c: F.lit(1) for c in ("phrase", "words", "part", "freq")})
    got = sorted(map(tuple, C.collocations(docs, top=25, min_count=12, longest=4, filter_bits=16).collect()))
    assert got == plain_collocations(rows, 12, 4, 25) and len(got) > 40


def test_long_texts_are_cut_between_pieces(monkeypatch):
    texts = ["short", None, "a b, c d. " * 40, "", "no break " * 60, "e f\n" * 100]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts), "lang": pa.array(list("abcdef"))})

    def runs(chunk):
        monkeypatch.setattr(C, "CHUNK", chunk)
        found, n = Counter(), 0
        for words, langs, lang in C._chunks([batch]):
            n += 1
            pieces = defaultdict(list)
            for i, doc, piece in zip(words.ids, words.doc, words.piece):
                pieces[langs[int(lang[doc])].as_py(), int(piece)].append(words.known[int(i)].as_py())
            found.update((lang, *p) for (lang, _), p in pieces.items())
        return found, n

    whole, cut = runs(1 << 20), runs(100)
    assert whole[0] == cut[0] and whole[1] == 1 and cut[1] > 5


def test_collocations_of_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_summaries_keep_frequent_numbers():
    rng = np.random.default_rng(0)
    stream = np.concatenate([rng.integers(0, 1 << 32, 50_000, dtype=np.uint32), np.repeat(np.arange(20, dtype=np.uint32), 600)])
    rng.shuffle(stream)
    summary = C.MisraGries(len(stream) // 600 + 1)
    for part in np.array_split(stream, 40):
        keys, counts = np.unique(part, return_counts=True)
        summary.add(keys, counts)
        summary.merge()
        assert len(summary.keys) <= summary.capacity
    assert set(range(20)) <= set(summary.reaching(600).tolist())


def plain_statistics(text):
    text = text or ""
    words = re.findall(WORD, text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_statistics():
    rng = random.Random(2)
    texts = [None, "", " \n\t\n ", "one", "a a a a", "a b c a b c", "x\nx\n\n\n x\nx\r\nx", "é #ü* 漢字 | <b>", "#" * 9, "w " * 30_000]
    texts += ["".join(rng.choices(["a", "b", "é", " ", " ", "\n", "#", "\t", "\x0b"], k=rng.randrange(60))) for _ in range(400)]
    counts, shares = statistics(pa.array(texts, pa.string()))
    assert [tuple(c) for c in counts.tolist()] == [plain_statistics(t) for t in texts]
    assert np.isfinite(shares).all() and shares.shape == (len(texts), len(FEATURES))
    assert statistics(pa.array([], pa.string()))[0].shape == (0, len(COUNTS))


def test_trees_learn_and_keep_directions():
    rng = np.random.default_rng(3)
    rows = rng.random((4000, 3), np.float32)
    labels = ((rows[:, 0] > 0.3) & (rows[:, 1] < 0.6) ^ (rng.random(4000) < 0.05)).astype(int)
    model = BoostedTrees(rows[:3000], labels[:3000], falling=[1, 2])
    assert ((model.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    for feature in (1, 2):
        low, high = rows.copy(), rows.copy()
        high[:, feature] += rng.random(4000, np.float32)
        assert (model.scores(high) <= model.scores(low) + 1e-12).all()


def test_rules_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    judged = judge_quality(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id").where("not base_failed").toPandas()
    kept = judged.groupby("quality")["kept"].mean()
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_rules_on_odd_rows(spark):
    fine = " ".join(f"word{i}" for i in range(60))
    rows = [(1, fine), (1, fine), (None, fine), (2, None), (3, ""), (4, "again and again " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"score": F.lit("x"), "label": F.lit("y")})
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    got = judge_quality(docs, no_labels).collect()
    assert sorted((str(r.doc_id), r.base_failed, r.kept) for r in got) == [
        ("1", False, True), ("1", False, True), ("2", True, False), ("3", True, False), ("4", True, False), ("None", False, True)]
    assert judge_quality(docs.limit(0), no_labels).count() == 0
    labels = spark.createDataFrame([(1, 1), (1, 1), (4, 0), (None, 1), (9, None)], "doc_id long, quality int")
    assert judge_quality(docs, labels).count() == len(rows)


def plain_trie(conversations):
    members, ends, children, below = defaultdict(list), defaultdict(list), defaultdict(set), {}
    for conv_id, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        below[node] = (sum(below[c][0] for c in children[node]) or 1,
                       sum(below[c][1] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0))
    return sorted(((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below[node],
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items()), key=str)


@pytest.mark.parametrize("part_turns", [7, 100_000])
def test_turn_trie(spark, part_turns):
    rng = random.Random(4)
    turns = [("user", "hi"), ("user", "hi "), ("assistant", "é"), (None, "hi"), ("user", None), ("userh", "i"), ("", "")]
    rows = [(i, rng.choices(turns[:rng.choice([2, 7])], k=rng.randrange(6))) for i in range(300)]
    rows += [(i, [("user", "the same"), ("assistant", "each time")]) for i in range(4090, 4290)]  # crosses a block of ids
    rows += [(5000, None), (5001, []), (5002, [("user", "long")] * 500), (5003, [("user", str(i)) for i in range(300)])]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>")
    table = table.withColumns({c: F.lit("x") for c in ("key", "sizes", "part", "node")})
    assert sorted(map(tuple, T.turn_trie(table, part_turns).collect()), key=str) == plain_trie(rows)


def test_trie_of_no_conversations(spark):
    assert T.turn_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")).count() == 0


def test_radix_tree_layouts():
    rng = random.Random(5)
    for width in (3, 16, 17, 48, 49, 256):
        keys = list({bytes([rng.randrange(width)]) + rng.randbytes(rng.randrange(4)) for _ in range(600)})
        tree = T.RadixNode(b"")
        for key in keys:
            T.insert(tree, key, key)
        found, todo = [], [(tree, b"")]
        while todo:
            node, path = todo.pop()
            if node.entry is not None:
                assert node.entry == path + node.path
                found.append(node.entry)
            todo.extend((child, path + node.path) for child in node)
        assert sorted(found) == sorted(keys)
