"""Packs documents into training sequences of several permitted lengths, best fit first.

Longer sequences waste less on their ends but cost more to train on, since attention looks at all pairs of
tokens. So lengths are chosen jointly: a piece goes where it leaves the least room; if it fits nowhere, the
length opens that costs least for each token it is likely to hold; at the end each sequence shrinks to the
shortest permitted length for what it got.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096)
#: Marks the end of a document within a sequence, between white space of its own.
END = "<|end|>"
#: A word with the white space before it.
WORD = re.compile(r"\s*\S+")
#: Cost of a sequence beside its tokens, in tokens, and the length at which attention costs as much as all else.
OVERHEAD = 64
ATTENTION = 65_536
BATCH_BYTES = 8 << 20
SEQUENCE = ("sequence_id long, capacity int, n_tokens int, text string, "
            "pieces array<struct<id:{id},piece:int,offset:int,n_tokens:int,start:int,end:int>>")


def cost(length: int) -> float:
    """Training cost of a sequence: a fixed part, one in proportion to its length, and attention to its square."""
    return OVERHEAD + length * (1 + length / ATTENTION)


def best_fit(sizes: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> list[tuple[int, list[int]]]:
    """(capacity, indices of ``sizes``) of each bin; every size is in one bin. Sizes may not exceed the largest.

    Largest pieces go first, ties by index.
    """
    lengths = sorted(set(capacities))
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    left = sum(sizes)
    bins: list[list[int]] = []
    used: list[int] = []
    rooms: list[tuple[int, int]] = []  # (room, bin), sorted
    for i in order:
        size = sizes[i]
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:
            room = min((c for c in lengths if c >= size), key=lambda c: (cost(c) / min(c, left), c))
            b = len(bins)
            bins.append([])
            used.append(0)
        bins[b].append(i)
        used[b] += size
        left -= size
        if room > size:
            insort(rooms, (room - size, b))
    return [(next(c for c in lengths if c >= n), items) for n, items in zip(used, bins)]


def cut(text: str, largest: int) -> list[tuple[int, str, bool]]:
    """(tokens, text, whether the document ends here) of each piece of a document; the texts make up the whole one."""
    words = WORD.findall(text.rstrip())
    words.append(text[len(text.rstrip()):])  # the end takes a token, and the white space before it
    parts = [words[at: at + largest] for at in range(0, len(words), largest)]
    return [(len(p), "".join(p), k == len(parts)) for k, p in enumerate(parts, 1)]


def pack_sequences(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   capacities: Sequence[int] = CAPACITIES, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """One row for each training sequence, which together hold the whole text of every row of ``docs``.

    Tokens are words between white space, and one end for each document. A document longer than the largest
    capacity is cut into full pieces and a rest. ``pieces`` lists, in order of the sequence's ``text``, each
    document's id, the number of its piece, its first token in the sequence and how many it has, and where its
    characters lie in ``text`` (``end`` not included). A document's pieces joined are its text, white space and
    all. Null texts are left out; an empty text is its end alone.

    Documents are packed in each task by batches of about ``batch_bytes``, so no row moves and memory stays
    bounded; a batch wastes at most its last sequences.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError("capacities must be positive")
    largest = max(capacities)

    def packed(rows: list[tuple], first: int) -> pd.DataFrame:
        pieces = [(i, k, *piece) for i, text in rows for k, piece in enumerate(cut(text, largest))]
        out = []
        for n, (capacity, items) in enumerate(best_fit([p[2] for p in pieces], capacities)):
            at, start, listed, texts = 0, 0, [], []
            for i, k, tokens, text, last in (pieces[x] for x in items):
                listed.append({"id": i, "piece": k, "offset": at, "n_tokens": tokens, "start": start, "end": start + len(text)})
                texts.append(f"{text} {END}\n" if last else text)
                at += tokens
                start += len(texts[-1])
            out.append((first + n, capacity, at, "".join(texts), listed))
        return pd.DataFrame(out, columns=["sequence_id", "capacity", "n_tokens", "text", "pieces"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = TaskContext.get().partitionId() << 33
        rows, size = [], 0
        for b in batches:
            for i, text in zip(b.id, b.text):
                rows.append((i, text))
                size += len(text) + 100
                if size >= batch_bytes:
                    out = packed(rows, made)
                    made, rows, size = made + len(out), [], 0
                    yield out
        if rows:
            yield packed(rows, made)

    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(pack, SEQUENCE.format(id=docs.schema[id_col].dataType.simpleString()))
