"""What each permitted sequence length would cost: sequences, padding and attention, if all documents were packed to it.

Best-fit packing depends only on how many pieces there are of each size. Those counts are few whatever the size of the
corpus, so a whole corpus is packed exactly without moving its texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (256, 512, 1024, 2048, 4096, 8192)
WORD = r"[^\x20\x09-\x0D]+"


def sequences_needed(pieces: Iterable[tuple[int, int]], capacity: int) -> int:
    """How many sequences best fit opens for (size, number) of pieces, none larger than ``capacity``.

    Largest pieces go first, each where it leaves the least room. A sequence that takes a piece is then the fullest
    one that may hold the next of that size, so sequences with equal room are filled together.
    """
    free: dict[int, int] = {}  # sequences by the room they have left
    rooms: list[int] = []  # its keys, sorted
    opened = 0

    def leave(room: int, sequences: int) -> None:
        if room and sequences:
            if room not in free:
                insort(rooms, room)
            free[room] = free.get(room, 0) + sequences

    for size, left in sorted(pieces, reverse=True):
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms.pop(at)
                sequences = free.pop(room)
            else:
                room, sequences = capacity, -(-left // (capacity // size))
                opened += sequences
            each = room // size
            full = min(sequences, left // each)
            leave(room - each * size, full)
            left -= full * each
            if full < sequences:  # fewer pieces are left than one more sequence could take
                leave(room - left * size, 1)
                leave(room, sequences - full - 1)
                left = 0
    return opened


def compare_lengths(docs: DataFrame, text_col: str = "text", capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """One row for each of ``capacities``: ``sequences``, ``words`` in them, ``padding`` and its share, ``cut_documents``
    and ``cost``, the pairs of words that attention compares.

    Words lie between white space. Texts without words, null ones too, are left out; repeated rows count each. Documents
    longer than the capacity are cut into full pieces and a rest. Without any documents all figures are 0.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError("capacities must be positive")
    lengths = docs.select(F.regexp_count(F.col(text_col), F.lit(WORD)).cast("long").alias("length")).where("length > 0")
    lengths = lengths.groupBy("length").agg(F.count("*").alias("documents"))
    capacity = F.explode(F.array(*[F.lit(c) for c in sorted(set(capacities))])).alias("capacity")
    cut = lengths.select("length", "documents", capacity)
    whole, rest = F.expr("length div capacity"), F.col("length") % F.col("capacity")
    pieces = cut.select("capacity", "length", "documents", F.explode(F.array(
        F.struct(F.col("capacity").cast("long").alias("size"), (whole * F.col("documents")).alias("pieces"),
                 F.lit(0).cast("long").alias("cut")),
        F.struct(rest.alias("size"), F.col("documents").alias("pieces"),
                 F.when(F.col("length") > F.col("capacity"), F.col("documents")).otherwise(0).alias("cut")))).alias("p"))
    pieces = pieces.groupBy("capacity", "p.size").agg(F.sum("p.pieces").alias("pieces"), F.sum("p.cut").alias("cut"))

    def pack(p: pd.DataFrame) -> pd.DataFrame:
        held = p[(p["size"] > 0) & (p.pieces > 0)]
        room = int(p.capacity.iloc[0])
        return pd.DataFrame({"capacity": [room], "words": [int((held["size"] * held.pieces).sum())], "cut": [int(p.cut.sum())],
                             "sequences": [sequences_needed(zip(held["size"].tolist(), held.pieces.tolist()), room)]})

    packed = pieces.groupBy("capacity").applyInPandas(pack, "capacity int, words long, cut long, sequences long")
    every = docs.sparkSession.range(1).select(capacity)
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    filled = every.join(packed, "capacity", "left").select(
        "capacity", zero("sequences").alias("sequences"), zero("words").alias("words"), zero("cut").alias("cut_documents"))
    room = F.col("sequences") * F.col("capacity")
    return filled.select("capacity", "sequences", "words", (room - F.col("words")).alias("padding"),
                         F.when(room > 0, (room - F.col("words")) / room).otherwise(0.0).alias("padding_share"),
                         "cut_documents", (room * F.col("capacity")).alias("cost"))
