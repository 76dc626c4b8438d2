"""Vectorised word and byte helpers that run inside Spark tasks, over UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
#: Lower-cases A-Z and leaves every other byte, so UTF-8 sequences stay intact.
LOWER = bytes.maketrans(_UPPER, _LOWER)
#: As LOWER, with every ASCII byte that is no letter or digit turned into a space.
ALNUM = bytes(b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else 32 for b in LOWER)
#: As LOWER, with digits and punctuation turned into a space.
LETTERS = bytes(32 if 48 <= b <= 57 else b for b in ALNUM)
#: As LOWER, with every kind of ASCII white space turned into a space.
SPACED = bytes(32 if 9 <= b <= 13 else b for b in LOWER)

BLOCK = 1 << 20
_P = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def blocks(data: bytes, size: int = BLOCK) -> Iterator[bytes]:
    """``data``, whose separators are spaces, in parts of at most ``size`` bytes cut at a space.

    Only a single word longer than ``size`` is cut within.
    """
    at = 0
    while len(data) - at > size:
        cut = data.rfind(b" ", at, at + size)
        cut = at + size if cut <= at else cut
        yield data[at:cut]
        at = cut
    yield data[at:] if at else data


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return (h ^ (h >> np.uint64(29))) * _MIX


def word_hashes(data: bytes) -> np.ndarray:
    """The 64-bit hash of each space-separated word of ``data``, in order.

    A polynomial of the word's bytes, taken for all words at once from running sums. The sum of a word that
    goes on in the next block is carried there.
    """
    if not _powers:
        with np.errstate(over="ignore"):
            _powers["up"] = np.cumprod(np.full(BLOCK + 1, _P, np.uint64))
            _powers["down"] = np.cumprod(np.full(BLOCK + 1, pow(_P, -1, 1 << 64), np.uint64))
    out, at, begun, carried = [], 0, None, 0  # carried: bytes so far of a word that the last block ended within
    for part in blocks(data):
        at += len(part)
        a = np.frombuffer(part, np.uint8)
        inside = np.zeros(len(a) + 2, np.int8)
        inside[1:-1] = a != 32
        edges = np.flatnonzero(np.diff(inside))
        if not len(edges):
            continue
        start, end = edges[::2], edges[1::2]
        total = np.zeros(len(a) + 1, np.uint64)
        np.cumsum((a + np.uint64(1)) * _powers["up"][: len(a)], out=total[1:])  # 1 more, so that NUL counts
        sums = (total[end] - total[start]) * _powers["down"][start]
        if carried:
            sums[:1] = begun + sums[:1] * np.uint64(pow(_P, carried, 1 << 64))
        if data[at: at + 1] in (b"", b" "):
            carried = 0
        else:
            carried = int(end[-1] - start[-1]) + (carried if len(sums) == 1 else 0)
            begun, sums = sums[-1:], sums[:-1]
        out.append(mix(sums))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def word_hash(word: str) -> int:
    """``word_hashes`` of a single word."""
    return int(word_hashes(word.encode())[0])
