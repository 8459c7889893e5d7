"""Token ids of whole texts, put together from encodings of the distinct words in them.

The tokenizers used here never make a token that reaches across a single
space between two characters that are no white space.  So a text is cut there,
each distinct word (with the space before it) is encoded once by the
tokenizer's own library, and the ids of the text are gathered with NumPy.
Where white space is of any other kind, the text stays uncut.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PASSAGE = 1 << 21
ENCODED = 1 << 12
JOINT = re.compile(r"(?<=[!-~]) (?=[!-~])")


def passages(texts: pa.Array, joint: re.Pattern = JOINT, lead: str = " ", size: int = PASSAGE) -> Iterator[tuple[list[int], list[str]]]:
    """Row numbers and texts, each text after ``lead``, in lists of about ``size`` characters.

    Longer texts are cut where ``joint`` matches, before the match, so a row
    can go on in the next list.  Null texts count as empty.
    """
    rows, held, total = [], [], 0
    for row, text in enumerate(texts):
        rest = lead + (text.as_py() or "")
        while rest is not None:
            place = joint.search(rest, size) if len(rest) > size else None
            part, rest = (rest[:place.start()], rest[place.start():]) if place else (rest, None)
            rows.append(row)
            held.append(part)
            total += len(part)
            if total >= size:
                yield rows, held
                rows, held, total = [], [], 0
    if rows:
        yield rows, held


def joined_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and where each begins, with the end as a last entry."""
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    return np.frombuffer(b"".join(coded), np.uint8), np.concatenate([[0], np.cumsum([len(c) for c in coded])]).astype(np.int64)


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The strings that lie one after another in ``data``, without copying them."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data))


def _ends_in_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place may be white space beyond ASCII."""
    one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    return ((two == 0xC2) & ((one == 0x85) | (one == 0xA0))) | ((three == 0xE1) & (two == 0x9A)) | (
        (three == 0xE2) & ((two == 0x80) | (two == 0x81))) | ((three == 0xE3) & (two == 0x80))


def _places(size: int, *some: np.ndarray) -> np.ndarray:
    """All places from 0 to ``size`` that any of the arrays holds, in order."""
    marked = np.zeros(size + 1, bool)
    for places in some:
        marked[places] = True
    return np.flatnonzero(marked)


def word_starts(data: np.ndarray, offsets: np.ndarray, spaces: bytes = b" ") -> np.ndarray:
    """Where the words of the joined texts begin, each with the single space before it; the end comes last.

    Each text begins with a space and so with a word.
    """
    at = np.flatnonzero(np.isin(data[1:-1], np.frombuffer(spaces, np.uint8))) + 1
    before = data[at - 1]
    at = at[(data[at + 1] > 32) & (before > 32) & (before != 127)]
    return _places(len(data), at[~_ends_in_space(data, at)], offsets)


# 1: letter, 2: digit, 3: mark.  An apostrophe can open a token of letters, so it is none of them.
_CLASS = np.zeros(256, np.uint8)
_CLASS[33:127] = 3
_CLASS[48:58] = 2
_CLASS[[*range(65, 91), *range(97, 123)]] = 1
_CLASS[ord("'")] = 0


def part_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` and the places inside words where letters, digits and marks meet.

    For tokenizers that split texts there before they look at their
    vocabulary.  There are far fewer distinct parts than words.
    """
    kind = _CLASS[data]
    at = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0)) + 1
    before, lead = data[at - 1], data[np.maximum(at - 2, 0)]
    accented = (lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
    return _places(len(data), starts, at[(kind[at - 1] > 0) | (accented & (kind[at] > 1))])


def load_tokenizer(path: str, plain: bool = False):
    """The tokenizer that a JSON file describes.  With ``plain``, special strings inside texts are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    return tokenizer


class WordEncoder:
    """Ids of words under one tokenizer; about ``keep`` distinct words are remembered between calls."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], keep: int = 1 << 19):
        self.encode, self.keep = encode, keep
        self._forget()

    def _forget(self):
        self.known = pa.array([], pa.large_string())
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _find(self, words: pa.Array) -> np.ndarray:
        """The number under which each word is remembered; new words are encoded."""
        if len(self.known) > self.keep:
            self._forget()
        slots = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        fresh = np.flatnonzero(slots < 0)
        if len(fresh):
            coded = words.take(pa.array(fresh)).dictionary_encode()
            names, places = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
            found = [ids for at in range(0, len(names), ENCODED) for ids in self.encode(names[at:at + ENCODED])]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
            slots[fresh] = places.astype(np.int64) + len(self.known)
            self.known = pa.concat_arrays([self.known, coded.dictionary])
            self.ids, self.first = np.concatenate([self.ids, flat]), np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        return slots

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` in order, and each word's number of ids."""
        slots = self._find(words)
        counts = (self.first[1:] - self.first[:-1])[slots]
        where = np.repeat(self.first[slots] - (np.cumsum(counts) - counts), counts)
        where += np.arange(len(where))
        return self.ids[where], counts
