"""Column expressions for post text: case folding, cleaning, tokens, hashtags.

All of them are built-in Spark expressions (regexes and higher-order array
functions), so they run inside the JVM and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.config import MARKERS, STOP_WORDS, TOPIC_PHRASES

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# One left-to-right pass over folded text: a mention, any character that is not
# a lower-case ASCII letter, digit, space or tab, or a URL. Each match becomes a
# space. Separate passes would depend on their order, so this stays one regex.
CLEAN_PATTERN = r"@[a-z0-9]+|[^a-z0-9 \t]|\w+://[^ \t\n\r\f\x0B]+"

# '#' followed by the longest run of ASCII letters, digits and underscores.
HASHTAG_PATTERN = r"#([A-Za-z0-9_]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(text: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is kept as is."""
    return F.translate(_col(text), _UPPER, _LOWER)


def split_tokens(clean: Column | str) -> Column:
    """Split cleaned text on runs of spaces and tabs, without empty tokens."""
    return F.filter(F.split(_col(clean), "[ \t]+"), lambda t: t != "")


def drop_markers(tokens: Column, markers: Iterable[str] = MARKERS) -> Column:
    """Remove repost and reply markers as whole tokens, at any position."""
    markers = list(markers)
    if not markers:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(markers))


def clean_text(folded: Column | str, markers: Iterable[str] = MARKERS) -> Column:
    """Clean folded text: blank out mentions, URLs and punctuation, drop markers
    and join the remaining tokens with single spaces."""
    blanked = F.regexp_replace(_col(folded), CLEAN_PATTERN, " ")
    return F.array_join(drop_markers(split_tokens(blanked), markers), " ")


def clean_tokens(clean: Column | str) -> Column:
    """Tokens of already cleaned text (single spaces); empty text gives []."""
    return F.filter(F.split(_col(clean), " "), lambda t: t != "")


def extract_hashtags(text: Column | str) -> Column:
    """Hashtag words in order, repeats kept; ASCII word characters only."""
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 1)


def is_stop_word(token: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """True when the lower-cased token is a stop word (an InSet hash lookup)."""
    return F.lower(token).isin(list(stop_words))


def contains_any(text_lower: Column, words: Iterable[str]) -> Column:
    """True when the (already lower-cased) text contains any of the words."""
    words = list(words)
    if not words:
        return F.lit(False)
    cond = text_lower.contains(words[0])
    for w in words[1:]:
        cond = cond | text_lower.contains(w)
    return cond


def matching_phrases(text_lower: Column, phrases: Iterable[str] = TOPIC_PHRASES) -> Column:
    """Distinct phrases contained in the lower-cased text, in list order."""
    phrases = list(dict.fromkeys(phrases))
    arr = F.array(*[F.lit(p) for p in phrases])
    return F.filter(arr, lambda p: text_lower.contains(p))
