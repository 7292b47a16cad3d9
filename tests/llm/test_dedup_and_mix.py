"""Exact and near duplicates, source mixing and licences on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import textwrap
from collections import defaultdict
from importlib.resources import files

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from moodwire.functions.text import fold_case
from moodwire.llm.exact_dedup import exact_groups
from moodwire.llm.licences import known_licences, scan_licences
from moodwire.llm.licence_texts import LICENCES
from moodwire.llm.mixing import PHASES, even_phases, in_training_order, mix
from moodwire.llm.simhash import fingerprint, near_groups, near_links

# Names that the operators use inside, as columns of the input.
CLASHING = ("hash", "key", "size", "_row", "positions", "sequence_id", "fingerprint", "templates")


def table(spark, rows):
    """(doc_id, text, source) rows with extra columns."""
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.withColumns({c: F.lit("x") for c in CLASHING})


def test_exact_groups(spark):
    rows = [(1, "Same text", "a"), (5, "same TEXT", "b"), (3, "same text ", "a"), (7, None, None), (8, "", "a"),
            (9, "É", "a"), (10, "é", "a"), (11, "long " * 40_000, "a"), (12, "long " * 40_000, "a")]
    got = {r.doc_id: r for r in exact_groups(table(spark, rows), fold_case, F.max).collect()}
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in got.items()} == {
        1: (5, 2, False), 5: (5, 2, True), 3: (3, 1, True), 7: (8, 2, False), 8: (8, 2, True),
        9: (9, 1, True), 10: (10, 1, True), 11: (12, 2, False), 12: (12, 2, True)}
    assert got[1].text_sha256 == hashlib.sha256(b"same text").hexdigest()
    assert {r.doc_id for r in exact_groups(table(spark, rows)).where("kept").collect()} == {1, 5, 3, 7, 9, 10, 11}
    repeated = exact_groups(table(spark, [(1, "a", None), (1, "a", None), (None, "b", None)])).collect()
    assert len(repeated) == 3 and all(r.kept for r in repeated)
    assert exact_groups(table(spark, [])).count() == 0


def plain_fingerprint(text, n=3):
    words = text.translate({c: c + 32 for c in range(65, 91)}).split()
    runs = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "   ", "One", "One two", "one TWO three", "É a b c a b c d", "a b c d e f g " * 50])
def test_fingerprint(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def plain_components(ids, prints, radius):
    top = {i: i for i in ids}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i
    for i, a in zip(ids, prints):
        for j, b in zip(ids, prints):
            if i < j and (a ^ b).bit_count() <= radius:
                x, y = find(i), find(j)
                top[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_near_links_connect_what_is_close(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = [rng.choice(centres) ^ sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randrange(5))}) for _ in range(300)]
    top = list(range(300))
    for a, b in near_links(np.zeros(300, np.int64), np.array(prints, np.uint64), radius):
        assert (prints[a] ^ prints[b]).bit_count() <= radius
        low, high = sorted((top[a], top[b]))
        top = [low if t == high else t for t in top]
    assert dict(enumerate(top)) == plain_components(range(300), prints, radius)


@pytest.mark.parametrize("block", [4096, 8])
def test_near_groups(spark, block):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(4000)]
    base = [rng.choices(words, k=400) for _ in range(6)]
    rows = [(i, " ".join(base[i % 6][:399] + [rng.choice(words)]), "s") for i in range(90)]
    rows += [(100, None, "s"), (101, " \n", None), (102, "w1", "s"), (103, " ".join(rng.choices(words, k=30_000)), "s")]
    got = {r.doc_id: r for r in near_groups(table(spark, rows), block=block).collect()}
    prints = [plain_fingerprint(t or "") for _, t, _ in rows]
    assert {k: r.component_id for k, r in got.items()} == plain_components([r[0] for r in rows], prints, 3)
    assert [got[r[0]].fingerprint % 2**64 for r in rows] == prints
    assert near_groups(table(spark, [])).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 60), "abcd"[min(3, i % 9)]) for i in range(3000)]
    rows += [(5000, None, None), (5001, "x y\u00a0z", None), (5002, "", "empty"), (5002, "", "empty")]
    docs = table(spark, rows)
    mixed = mix(docs)
    got = mixed.collect()
    assert len(got) == len(rows) and all(r.taken == r["size"] * len(r.positions) and len(r.positions) <= 2 for r in got)
    assert all(0 <= p <= 1 for r in got for p in r.positions)
    source, sums = {r[0]: r[2] for r in rows}, defaultdict(lambda: [0, 0, 0.0])
    for r in got:
        s = sums[source[r.doc_id]]
        s[0], s[1], s[2] = s[0] + r["size"], s[1] + r.taken, r.target
        assert r.source_size == sum(x["size"] for x in got if source[x.doc_id] == source[r.doc_id]) if r.doc_id > 4000 else True
    weights = dict(zip(["a", "b", "c", "d", "empty", None], [5, 2, 1, 5, 2, 1]))
    left, free, target = 1.5 * sum(s[0] for s in sums.values()), set(sums), {}
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sums[s][0]}
        if not over:
            target |= share
            break
        target |= {s: 2 * sums[s][0] for s in over}
        left, free = left - sum(2 * sums[s][0] for s in over), free - over
    for s, (size, taken, found) in sums.items():
        assert found == pytest.approx(target[s]) and abs(taken - found) <= 30, s
    again = {(r.doc_id, r.taken) for r in mix(docs.repartition(3)).collect()}
    assert again == {(r.doc_id, r.taken) for r in got}
    ordered = in_training_order(docs, mixed).collect()
    at = {place: r.doc_id for r in got for place in r.places}
    assert [at[i] for i in range(len(at))] == [r.doc_id for r in ordered]
    assert len(ordered) == sum(len(r.positions) for r in got) and ordered[0].asDict().keys() == set(docs.columns)
    assert mix(table(spark, [])).count() == 0


def test_mix_follows_the_schedule(spark):
    rng = random.Random(5)
    docs = table(spark, [(i, "w " * rng.randrange(1, 40), "abc"[i % 3]) for i in range(6000)])
    words = mix(docs).join(docs.select("doc_id", "source"), "doc_id").withColumn("position", F.explode("positions"))
    quarters = defaultdict(lambda: [0, 0, 0, 0])
    for r in words.select("source", "size", "position").collect():
        quarters[r.source][min(3, int(r.position * 4))] += r["size"]
    total = sum(map(sum, quarters.values()))
    for k in range(4):
        assert sum(q[k] for q in quarters.values()) == pytest.approx(total / 4, rel=0.02)
        for s, rates in zip("ac", (PHASES[0], PHASES[2])):  # PHASES[1], that of b, is constant
            found = quarters[s][k] / quarters["b"][k] / (quarters[s][0] / quarters["b"][0])
            assert found == pytest.approx(rates[k] / rates[0], rel=0.1)


def test_even_phases():
    rates = even_phases([(1, 3), (2, 1, 1, 2), (1, 1)], [600, 200, 0])
    shares = [[r / sum(row) for r in row] for row in rates]
    assert [600 * a + 200 * b for a, b in zip(*shares[:2])] == pytest.approx([200] * 4)
    assert even_phases([(0, 1), (1, 0)], [5, 1])[0][0] == 0
    one = even_phases([(1, 2, 5)], [7])[0]
    assert one == pytest.approx([one[0]] * 3)


def test_licences(spark):
    mit = LICENCES["MIT"][0]
    rows = [(1, "Copyright (c) 1999 Jo Doe\n\n" + mit.upper().replace(",", " ;"), None), (2, mit + "and more", None), (3, None, None),
            (4, "Some text.\nReleased under the MIT Licence\nlicensed under CC BY-NC 4.0", None), (5, "!!!", "a"), (5, "!!!", "a")]
    got = sorted(scan_licences(table(spark, rows), known_licences(spark)).select("doc_id", "licence", "notices").collect())
    assert [tuple(r) for r in got] == [(1, "MIT", []), (2, None, []), (3, None, []), (4, None, ["CC-BY-NC-4.0", "MIT"]),
                                       (5, None, []), (5, None, [])]
    assert scan_licences(table(spark, []), known_licences(spark)).count() == 0


def test_long_licences(spark):
    def licence(name):
        return files("moodwire.llm").joinpath("licence_files", f"{name}.txt").read_text()
    gpl, apache = licence("GPL-3.0-only"), licence("Apache-2.0")
    head, body = gpl.split("Preamble", 1)
    body = body.split("END OF TERMS")[0]
    rewrapped = [head + "Preamble\n\n" + "\n\n".join(textwrap.fill(x, n) for x in body.split("\n\n")) for n in (50, 63, 71, 100)]
    apache_terms = apache.split("END OF TERMS")[0]
    texts = {"GPL-3.0-only": [gpl, gpl.upper(), *rewrapped], "MPL-2.0": [licence("MPL-2.0")], "LGPL-2.1-only": [licence("LGPL-2.1-only")],
             "Apache-2.0": [apache, *("\n\n".join(textwrap.fill(x, n) for x in apache_terms.split("\n\n")) for n in (40, 60, 90))],
             "GPL-2.0-only": [licence("GPL-2.0-only").replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")],
             None: [gpl + "More", gpl.replace("warranty", "guarantee")]}
    rows = [(name, text) for name, found in texts.items() for text in found]
    got = scan_licences(table(spark, [(i, text, None) for i, (_, text) in enumerate(rows)]), known_licences(spark)).collect()
    assert [r.licence for r in sorted(got, key=lambda r: r.doc_id)] == [name for name, _ in rows]
