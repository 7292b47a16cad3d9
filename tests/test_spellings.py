"""Misspelt names against a plain Python version, on names made up for the test."""

from __future__ import annotations

import random

from tests.compare import assert_same_bag, duck

from moodwire.operators.spellings import merge_spellings
from moodwire.plans.spellings import MERGE_HASHTAG_SPELLINGS_SQL, merge_hashtag_spellings

LETTERS = "abé1"


def slips(word):
    """All words one typing slip away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in LETTERS + "s"} | {a + x + b[1:] for a, b in cuts if b for x in LETTERS}
            | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {word}


def plain_merge(freq):
    digits = lambda w: "".join(c for c in w if c.isdigit())
    correct = {}
    for word, n in freq.items():
        found = [(-freq[c], c) for c in slips(word) & freq.keys() if freq[c] >= 5 * n and min(len(c), len(word)) >= 5 and digits(c) == digits(word)]
        if found:
            correct[word] = min(found)[1]
    ends = {}
    for word in correct:
        end = word
        while end in correct:
            end = correct[end]
        ends[word] = end
    return sorted((w, freq[w], e, freq[e] + sum(freq[x] for x, y in ends.items() if y == e)) for w, e in ends.items())


def test_merge_spellings(spark):
    rng = random.Random(1)
    freq = {"".join(rng.choices(LETTERS, k=rng.choice([4, 5, 6, 7]))): 5 ** rng.randrange(7) for _ in range(900)}
    freq |= {"chain": 1, "chains": 5, "chainss": 25, "chainsss": 125, "a": 10 ** 6}
    names = spark.createDataFrame(list(freq.items()), "name string, freq long")
    got = sorted(map(tuple, merge_spellings(names).collect()))
    assert got == plain_merge(freq) and len(got) > 100
    assert merge_spellings(names.limit(0)).count() == 0


def test_merge_hashtag_spellings(spark, data_root):
    for folder in ("odd", "sf0.01"):
        tables = f"{data_root}/{folder}"
        assert_same_bag(merge_hashtag_spellings(spark, tables).collect(), duck(tables).sql(MERGE_HASHTAG_SPELLINGS_SQL).fetchall())
