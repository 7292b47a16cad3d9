"""Long phrase lists and lexicon entries of several words, against plain Python
versions on rows made up for these tests."""

from __future__ import annotations

import random

import pytest
from moodwire.operators.phrases import match_phrases

VALENCES = {"bad": -2.5, "good": 2.0, "not bad": 1.5, "not bad at all": 3.0, "bad at": -1.0, "at all": 0.5, "very good": 3.5,
            "no": -1.0, "good but": 0.7, "all": 0.1, "not  bad": 9.0, "x bad": 9.0}
KINDS = {"not": "negator", "very": "booster", "hardly": "dampener", "never": "negator"}


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_match_phrases(spark, limit):
    rng = random.Random(1)
    letters = "abcAB é.ß😀\n"
    text = lambda n: "".join(rng.choices(letters, k=n))
    texts = [(i, text(rng.randrange(60))) for i in range(300)] + [(300, None), (301, ""), (302, "ab " * 20_000 + "zebra"), (303, "x"), (304, "x")]
    phrases = [text(rng.randrange(8)) for _ in range(400)] + [None, "", "a", "A", "😀", "zebra", "x", "not there", "%", ".*"]
    got = match_phrases(spark.createDataFrame(texts, "id long, text string"), spark.createDataFrame([(p,) for p in phrases], "phrase string"),
                        key="id", max_broadcast_bytes=limit)
    assert got.columns == ["id", "text", "phrase"]
    want = sorted((i, p) for i, t in texts for p in {p.lower() for p in phrases if p} if p in (t or "").lower())
    assert sorted((r.id, r.phrase) for r in got.collect()) == want and len(want) > 1000


def test_match_no_phrases(spark):
    texts = spark.createDataFrame([(1, "a")], "id long, text string")
    assert match_phrases(texts, spark.createDataFrame([(None,), ("",)], "phrase string")).count() == 0


def merged(tokens):
    """The tokens with each run that is an entry as one, the longest first."""
    out, i = [], 0
    while i < len(tokens):
        n = next((n for n in range(len(tokens) - i, 1, -1) if " ".join(tokens[i:i + n]) in VALENCES), 1)
        out.append(" ".join(tokens[i:i + n]))
        i += n
    return out


def compound(text):
    tokens = merged([t for t in text.split(" ") if len(t) > 1])
    values = []
    for i, token in enumerate(tokens):
        v = VALENCES.get(token, 0.0)
        for back, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
            kind = KINDS.get(tokens[i - back]) if i >= back else None
            step = 0.293 * decay * ((v > 0) - (v < 0))
            v = v + step if kind == "booster" else v - step if kind == "dampener" else v * -0.74 if kind == "negator" else v
        values.append(v)
    if "but" in tokens:
        at = tokens.index("but")
        values = [v * (0.5 if i < at else 1.5 if i > at else 1) for i, v in enumerate(values)]
    total = sum(values)
    return total / (total * total + 15) ** 0.5
