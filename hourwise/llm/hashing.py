"""Vectorised 64-bit names for the words and word windows of many texts at once.

A word's name is a sum over its bytes, modulo 2**64: a random coefficient for the byte times one for its
place in the word.  So the names of all words come from one running sum, and no pattern of letters makes
different words alike.  The name of n words combines the names of the two halves.  Equal windows have equal
names; different windows share a name about once in 2**64 pairs, so where names decide a result, a `second`
name is compared as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_places = np.zeros(0, np.uint64)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the coefficient of each."""

    in_word: np.ndarray
    coefficients: np.ndarray


def alphabet(in_word: bytes, fold_case: bool) -> Alphabet:
    """Words are runs of the bytes ``in_word``; with ``fold_case``, A-Z count as a-z."""
    mask, coefficients = np.zeros(256, bool), _BYTES.copy()
    mask[list(in_word)] = True
    if fold_case:
        coefficients[65:91] = coefficients[97:123]
    return Alphabet(mask, coefficients)


# Runs of anything but ASCII white space.
PLAIN = alphabet(bytes(b for b in range(256) if b != 32 and not 9 <= b <= 13), fold_case=False)
# Runs of ASCII letters and digits and of all characters beyond ASCII, whatever their case.
FOLDED = alphabet(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()), fold_case=True)


def _place_coefficients(count: int) -> np.ndarray:
    """A random odd coefficient for each of the first ``count`` places in a word, the same in every process."""
    global _places
    if len(_places) >= count:
        return _places
    made = mix(mix(np.arange(1, max(count, 1024) * 5 // 4, dtype=np.uint64) * _MIX)) | np.uint64(1)
    if count <= 2 * CHUNK:
        _places = made
    return made


def mix(names: np.ndarray) -> np.ndarray:
    names = names ^ (names >> np.uint64(32))
    names = names * _MIX
    return names ^ (names >> np.uint64(29))


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text begins, with the end at last."""
    column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_string(column.type) else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """Words of several texts in order: names, first byte and end of each, and each text's first word."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    prefixes: list[np.ndarray]


def name_words(data: np.ndarray, offsets: np.ndarray, letters: Alphabet, prefixes: tuple[int, ...] = ()) -> Words:
    """Name all words of the texts that begin at ``offsets`` in ``data``.

    For each length in ``prefixes`` also name the words' first bytes; 0 stands for a shorter word.
    """
    inside = letters.in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    begins[at] = inside[at]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    names, parts = np.empty(len(starts), np.uint64), [np.zeros(len(starts), np.uint64) for _ in prefixes]
    word = 0
    while word < len(starts):
        # The words that begin within the next chunk of bytes.
        last = max(word + 1, int(np.searchsorted(starts, starts[word] + CHUNK)))
        low, high = starts[word], ends[last - 1]
        s, e = starts[word:last] - low, ends[word:last] - low
        place = np.arange(high - low) - np.repeat(s, np.diff(s, append=high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(letters.coefficients[data[low:high]] * _place_coefficients(int(place.max()) + 1)[place], out=sums[1:])
        names[word:last] = mix(sums[e] - sums[s] + (e - s).astype(np.uint64))
        for length, part in zip(prefixes, parts):
            enough = e - s >= length
            part[word:last][enough] = mix(sums[s[enough] + length] - sums[s[enough]] + np.uint64(length << 32))
        word = last
    return Words(names, starts, ends, np.searchsorted(starts, offsets), parts)


def join_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of two strings, one after the other, from their names."""
    return mix(left * np.uint64(0xA0761D6478BD642F) + (right ^ np.uint64(0xE7037ED1A0B428DB)))


def second(names: np.ndarray) -> np.ndarray:
    """Other names for the same things; what is combined from them is independent of the first names."""
    return mix(names * np.uint64(0xE7037ED1A0B428DB) + np.uint64(0x8EBC6AF09C88C6E3))


def short(names: np.ndarray) -> np.ndarray:
    """The upper half of each name."""
    return (names >> np.uint64(32)).astype(np.uint32)


def window_names(names: np.ndarray, length: int) -> np.ndarray:
    """Names of all windows of ``length`` neighbours, by doubling."""
    if len(names) < length:
        return np.zeros(0, np.uint64)
    done, parts, at = names, [], 0
    size = 1
    while True:
        if length & size:
            parts.append((size, done))
        size *= 2
        if size > length:
            break
        done = join_names(done[:len(done) - size // 2], done[size // 2:])
    count = len(names) - length + 1
    out, at = None, 0
    for size, part in reversed(parts):
        piece = part[at:at + count]
        out = piece if out is None else join_names(out, piece)
        at += size
    return out


def whole(first: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` windows of ``length`` words lie within one text; ``first`` as in `Words`."""
    ok = np.ones(count, bool)
    for k in range(1, length):
        cut = first[1:-1] - k
        ok[cut[(cut >= 0) & (cut < count)]] = False
    return ok


def signed(names: np.ndarray) -> pa.Array:
    return pa.array(names.view(np.int64))
