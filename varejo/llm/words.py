"""Hashes of all words of many texts at once, by prefix sums over their bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES, CHUNK_TEXTS = 1 << 20, 1 << 16
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes as they count in words. ASCII white space becomes 0, a separator; the character 0 is none.
AS_WRITTEN = np.arange(256, dtype=np.uint8)
AS_WRITTEN[0] = 255
AS_WRITTEN[[0x20, *range(0x09, 0x0E)]] = 0
#: The same with A-Z as a-z.
FOLDED = AS_WRITTEN.copy()
FOLDED[65:91] += 32
#: The same with every ASCII character but letters and digits as a separator.
LETTERS = np.array([b if chr(b).isalnum() or b > 127 else 0 for b in FOLDED.tolist()], np.uint8)
LETTERS[0] = 0
CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit values in which every bit depends on all."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, null as empty, in lists of at most CHUNK_TEXTS and about CHUNK_BYTES, or one longer text."""
    own, held = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        if own and (held + len(raw) > CHUNK_BYTES or len(own) == CHUNK_TEXTS):
            yield own
            own, held = [], 0
        own.append(raw)
        held += len(raw)
    if own:
        yield own


class Words:
    """The words of texts: starts and ends in the joined bytes, and each word's text."""

    def __init__(self, texts: list[bytes], fold: np.ndarray = FOLDED):
        self.bytes = fold[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
        inside = np.concatenate(([False], self.bytes != 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text_ends = np.cumsum([len(t) + 1 for t in texts])
        #: The first word of each text, and the number of all words.
        self.firsts = np.append(0, np.searchsorted(self.starts, self.text_ends))
        self.counts = np.diff(self.firsts)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        with np.errstate(over="ignore"):
            powers = np.full(len(self.bytes), BASE, np.uint64)
            self.sums = np.append(np.uint64(0), np.cumsum(CODES[self.bytes] * np.cumprod(powers)))
            back = np.full(len(self.bytes), INVERSE, np.uint64)
            self.back = np.cumprod(back)[self.starts]

    def hashes(self, most: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first bytes."""
        ends = self.ends if most is None else np.minimum(self.ends, self.starts + most)
        return mixed((self.sums[ends] - self.sums[self.starts]) * self.back)


def windows(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place of the first word) of each run of width words within one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0], np.zeros(0, np.int64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = mixed(out * np.uint64(BASE) + hashes[k : k + n])
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.flatnonzero(text[:n] == text[width - 1 :])
    return out[whole], whole
