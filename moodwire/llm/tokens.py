"""Token ids of whole texts from a byte-level BPE vocabulary.

Invented or rare words aside, a corpus repeats its words, and a byte-level
BPE splits text before every single space that a word follows. So the ids of a
text are the ids of its space-separated words in a row, and each distinct word
goes through the tokenizer once per worker.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

#: Distinct words remembered per worker (some 200 bytes each) before starting afresh.
REMEMBERED_WORDS = 1_000_000
ID_TYPE = np.dtype("<u4")

# A space that no word follows. If white space also precedes it, the split depends on the
# neighbours, and the text goes through the tokenizer whole.
_LOOSE = re.compile(r" (?:\s|\Z)")
_RUN = re.compile(r"\s (?:\s|\Z)")
# Marks that a word may end in; after a letter they are always split off, all together.
_TAIL = ".,;:!?#$%&*|"


def _shown_bytes() -> list[str]:
    """The character that a byte-level vocabulary writes for each byte: the
    byte's own if it prints, else the next free one from code point 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in prints]
    return [chr(b if b in prints else 256 + others.index(b)) for b in range(256)]


_SHOWN = _shown_bytes()


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordwiseEncoder:
    """Encodes texts with a byte-level BPE of the `tokenizers` library that
    splits on GPT-2's pattern and adds no prefix space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._merge = self._tokenizer.model.tokenize
        self._words: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def _learn(self, word: str) -> bytes:
        """Ids of a new word with a space before it, remembered from now on.
        Marks after a word are looked up apart, so `word`, `word,` and `word.`
        cost one run of the merges."""
        core = word.rstrip(_TAIL)
        if core.isalpha():
            ids = self._words.get(core)
            if ids is None:
                # Letters only: one piece, which the pattern would not split.
                piece = " " + core
                piece = "".join(map(_SHOWN.__getitem__, piece.encode()))
                ids = array("I", [t.id for t in self._merge(piece)]).tobytes()
                self._words[core] = ids
            if core != word:
                tail = word[len(core):]
                if tail not in self._marks:
                    self._marks[tail] = self._ids(tail)
                ids += self._marks[tail]
        else:
            ids = self._ids(" " + word)
        self._words[word] = ids
        return ids

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
            self._marks.clear()
        out, known = [], self._words.get
        for text in texts:
            if not text:
                out.append(b"")
            elif _LOOSE.search(text) and _RUN.search(text):
                out.append(self._ids(text))
            else:
                first, *words = text.split(" ")
                ids = list(map(known, words))
                if None in ids:
                    ids = [x or known(w) or self._learn(w) for x, w in zip(ids, words)]
                out.append((self._ids(first) if first else b"") + b"".join(ids))
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> WordwiseEncoder:
    """The worker's encoder for a tokenizer file; its words last from task to task."""
    return WordwiseEncoder(path)
