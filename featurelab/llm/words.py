"""Word and shingle hashes of whole Arrow text columns, computed with NumPy.

Words are runs of characters other than ASCII white space, with A-Z
lower-cased.  A word's hash is a polynomial over its UTF-8 bytes modulo 2^64,
taken as a difference of prefix sums, so a batch of texts is hashed without a
Python loop over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES = np.arange(256, dtype=np.uint8)
_IS_WORD = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUE = mix(_FOLDED.astype(np.uint64) + np.uint64(1))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(n + SLICE_BYTES, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def _pieces(starts: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the pieces of at most ``longest`` bytes that cover each word, each overlapping the next by two bytes."""
    step = longest - 2
    count = np.maximum(1, -(-(ends - starts - 2) // step))
    turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    begin = np.repeat(starts, count) + turn * step
    return begin, np.minimum(begin + longest, np.repeat(ends, count))


def _slice_hashes(data: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of ``data``, or of the pieces of words over ``longest`` bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    if longest is not None:
        starts, ends = _pieces(starts, ends, longest)
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=total[1:])
    return starts, ends, mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(texts: pa.Array, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts``, start, end and hash of every word in them, and each text's first word.

    The last array has one more entry than ``texts``; null texts have no words.
    With ``longest``, a word of more bytes comes as several words: pieces that
    overlap by two bytes, so that each run of three bytes lies whole in one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), nothing, space)
    offsets = np.frombuffer(spaced.buffers()[1] or bytes(8), np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    at, found = int(offsets[0]), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and _IS_WORD[data[end - 1]]:  # a slice ends after white space
            space = np.flatnonzero(~_IS_WORD[data[end:end + SLICE_BYTES]])
            end = end + int(space[0]) + 1 if len(space) else min(end + SLICE_BYTES, len(data))
        starts, ends, hashes = _slice_hashes(data[at:end], longest)
        found.append((starts + at, ends + at, hashes))
        at = end
    starts, ends, hashes = map(np.concatenate, zip(*found))
    return data, starts, ends, hashes, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the offset of each text's first word."""
    return word_spans(texts)[3:]


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Hash of each run of ``width`` words of one text, repeats included.

    A text with fewer words gives one shingle, its whole sequence; a text
    without words gives none.
    """
    size = min(width, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for j in range(size):
        total = total * np.uint64(_MULTIPLIER) + words[j:len(words) - size + 1 + j]
    return mix(total)


def shingle_set(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of one text."""
    return np.unique(shingle_hashes(words, width))
