"""The words of many texts at once, as arrays.

All texts of a batch are one run of bytes, which numpy splits into words without
a Python step per word. Each distinct word is kept once, so that equal words have
equal numbers, and what follows compares numbers instead of strings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SMALL = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last
    one ends. A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


@dataclass
class Words:
    """The words of a batch in order: `known` holds each distinct one, `ids` says
    which of them stands at each place, `doc` in which text and `piece` in which
    part of it. Parts are numbered over the whole batch, with gaps."""

    known: pa.BinaryArray
    ids: np.ndarray
    doc: np.ndarray
    piece: np.ndarray


def find_words(data: np.ndarray, ends: np.ndarray, blanks: bytes = WHITE_SPACE, breaks: bytes = b"",
               small: bool = False) -> Words:
    """Split the texts of `text_bytes` at `blanks` and `breaks`; the latter also
    end a piece. `small` turns A-Z into small letters."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(blanks)], kinds[list(breaks)] = 1, 2
    kind = kinds[data]
    opened = np.bincount(ends[:-1][ends[:-1] < len(data)], minlength=len(data)).astype(np.int32)
    inside = kind == 0
    first, last = inside.copy(), inside.copy()
    fresh = opened > 0
    first[1:] &= ~inside[:-1] | fresh[1:]
    last[:-1] &= ~inside[1:] | fresh[1:]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    letters = data[inside]
    if small:
        letters = _SMALL[letters]
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    doc = np.cumsum(opened, dtype=np.int32)[starts] - 1
    piece = np.cumsum(opened + (kind == 2), dtype=np.int32)[starts]
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), doc, piece)


def renumbered(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers from 0 for equal codes, and of each number its first place and how
    often it occurs."""
    _, at, numbers, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    return numbers, at, counts
