"""Cleaning and hashtag extraction on generated strings, against a direct
Python implementation of the same rules; the strings are made up for the
test from characters that exercise each rule."""

from __future__ import annotations

import random
import re

from moodwire.config import MARKERS
from moodwire.functions import text as T

ALPHABET = list("abcXYZ019 _@#:/.-&;'\t\n") + ["É", "é", "ß", "😀", "https://", "RT ", "re ", "@news_desk",
                                               "#Tag", "t.co/x", " ", "\x0b"]


def _python_clean(text: str) -> str:
    folded = text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    blanked = re.sub(T.CLEAN_PATTERN, " ", folded, flags=re.ASCII)
    return " ".join(t for t in re.split(r"[ \t]+", blanked) if t and t not in MARKERS)


def _python_tags(text: str) -> list[str]:
    folded = text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return re.findall(r"#([A-Za-z0-9_]+)", folded)


def test_cleaning_and_hashtags_match_python(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40))) for _ in range(600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", T.clean_text(T.fold_case("text")).alias("c"),
                     T.extract_hashtags(T.fold_case("text")).alias("h")).collect()
    for r in rows:
        assert r.c == _python_clean(texts[r.i]), texts[r.i]
        assert list(r.h) == _python_tags(texts[r.i]), texts[r.i]


def test_clean_text_is_idempotent_on_generated_strings(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    once = df.select(T.clean_text(T.fold_case("text")).alias("c"))
    twice = once.select(T.clean_text("c").alias("c2"), "c")
    assert twice.where("c <> c2").count() == 0
