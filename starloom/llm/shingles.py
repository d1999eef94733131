"""Word shingles of whole texts as sets of 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import re

import numpy as np

GAP = re.compile(rb"[\x20\x09-\x0D]")
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class Powers:
    """Powers of the hash's base and of its inverse modulo 2^64, as many as the longest piece so far needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, BASE)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, INVERSE)], dtype=np.uint64)


POWERS = Powers()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str, piece: int = 1 << 20) -> np.ndarray:
    """A hash of each white-space separated word, with A-Z in lower case.

    Every word's polynomial hash comes from running sums over the text's bytes.  Long
    texts are cut between words into pieces, which bounds the memory used.
    """
    data, out, at = text.encode("utf-8", "surrogatepass"), [], 0
    while at < len(data):
        cut = GAP.search(data, at + piece)
        end = cut.start() if cut else len(data)
        raw = np.frombuffer(b" " + data[at:end] + b" ", np.uint8)
        gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
        edge = np.flatnonzero(gap[1:] != gap[:-1])
        first, last = edge[::2], edge[1::2]
        POWERS.reach(len(raw))
        lower = raw + ((raw >= 65) & (raw <= 90)).astype(np.uint8) * np.uint8(32)
        sums = np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * POWERS.up[:len(raw)], dtype=np.uint64)
        out.append(mixed((sums[last] - sums[first]) * POWERS.down[first]))
        at = end
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def shingle_set(text: str | None, n_words: int) -> np.ndarray:
    """Sorted hashes of the distinct ``n_words``-word shingles of ``text``.

    A text with fewer words has its whole word sequence as the only shingle; one
    without words (or a null text) has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    span = min(n_words, len(words))
    starts = len(words) - span + 1
    joined = np.full(starts, np.uint64(span))
    for i in range(span):
        joined = mixed(joined * BASE + words[i:i + starts])
    return np.unique(joined)


class MinHash:
    """Signatures of ``size`` hash functions; the share of equal places estimates the Jaccard similarity."""

    def __init__(self, size: int, seed: int = 7):
        self.factors = (np.random.default_rng(seed).integers(0, 1 << 32, size, np.uint32) | np.uint32(1))[:, None]

    def sign(self, shingles: np.ndarray, most: int = 4096) -> np.ndarray:
        """The signature of a set with at least one shingle, computed ``most`` shingles at a time."""
        least = None
        for at in range(0, len(shingles), most):
            x = (shingles[at:at + most] >> np.uint64(32)).astype(np.uint32)[None, :] * self.factors
            x ^= x >> np.uint32(16)
            x *= np.uint32(0x7FEB352D)
            x ^= x >> np.uint32(15)
            part = x.min(axis=1)
            least = part if least is None else np.minimum(least, part)
        return least
