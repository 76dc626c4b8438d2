"""Near-duplicate documents by SimHash, through an inverted index over the fingerprints' bytes.

Fingerprints of 8 bytes that differ in at most ``d`` bits share at least 8 - ``d`` bytes at the same
positions. The index therefore posts fingerprints under the bytes at some positions, tallies for each
pair that meets how many of the 8 bytes match, keeps pairs that reach the guaranteed minimum, and
verifies those by their bits. Posting single bytes would bring together one pair in 32 of all; posting
groups of three positions, chosen so that any four matching positions contain one of them, finds the same
pairs with lists that stay short as the corpus grows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger.llm.components import components
from roamledger.llm.text import LOWER
from roamledger.sources.store import checkpointed

SEED = 42
#: Shingles hashed at a time, and fingerprints of one posting list compared in one task.
BLOCK = 1 << 16
LIST = 1024


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text as a signed integer: a bit is set if over half the shingles' hashes set it.

    Words are what white space separates, with A-Z in lower case. Shorter texts are one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at: at + BLOCK + shingle - 1]
        joined = b" ".join(part)
        end = np.cumsum([len(w) + 1 for w in part]) - 1
        start = np.concatenate([[0], end[:-1] + 1])
        k = min(len(part), shingle) - 1
        h = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], SEED)
                         for i, j in zip(start[: len(part) - k].tolist(), end[k:].tolist())), "<u8", len(part) - k)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle: int = 4) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of.asNondeterministic()(text.cast("binary"))


def position_groups(matches: int) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any ``matches`` of the 8 positions contain one of them."""
    if matches != 4:
        return list(combinations(range(8), min(matches, 4)))
    part = [0, 0, 0, 1, 1, 1, 2, 2]
    groups = []
    for g in combinations(range(8), 3):  # three of one part, or two of one and one of the next
        n = [sum(part[i] == k for i in g) for k in range(3)]
        if 3 in n or any(n[k] == 2 and n[(k + 1) % 3] == 1 for k in range(3)):
            groups.append(g)
    return groups


def _byte(x: Column, i: int) -> Column:
    return F.shiftrightunsigned(x, 8 * i).bitwiseAND(F.lit(255))


def close_pairs(prints: DataFrame, max_bits: int = 4, list_rows: int = LIST) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values at most ``max_bits`` bits apart.

    Lists of up to ``list_rows`` fingerprints give each such pair. Longer ones are compared in blocks, and
    each pair of blocks gives only the links that keep its fingerprints connected, so that the output stays
    in proportion to the fingerprints; what is connected is the same.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("only up to 7 differing bits leave a byte that must match")
    least = 8 - max_bits
    groups = position_groups(least)
    x = F.col("fingerprint")
    keys = []
    for k, g in enumerate(groups):
        key = F.lit(k).cast("long")
        for i in g:
            key = F.shiftleft(key, 8).bitwiseOR(_byte(x, i))
        keys.append(key)
    posts = prints.select(x, F.explode(F.array(*keys)).alias("key"))
    sizes = posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    posts = checkpointed(posts.join(sizes, "key"))
    short = posts.where(F.col("n") <= list_rows)
    a, b = F.col("p.fingerprint"), F.col("q.fingerprint")
    tally = sum((_byte(a.bitwiseXOR(b), i) == 0).cast("int") for i in range(8))
    pairs = (short.alias("p").join(short.alias("q"), (F.col("p.key") == F.col("q.key")) & (a < b))
             .where((tally >= least) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits))
             .select(a.alias("a"), b.alias("b")))

    blocks = F.ceil(F.col("n") / list_rows).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    long = (posts.where(F.col("n") > list_rows).withColumn("mine", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("fingerprint", "key", "mine", F.least("mine", "other").alias("i"),
                    F.greatest("mine", "other").alias("j")))

    def connect(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf.fingerprint[pdf.mine == pdf.i[0]].to_numpy().view(np.uint64)
        right = pdf.fingerprint[pdf.mine == pdf.j[0]].to_numpy().view(np.uint64)
        root: dict[int, int] = {}

        def find(v: int) -> int:
            while root.setdefault(v, v) != v:
                root[v] = v = root[root[v]]
            return v

        links = []
        for v in left:
            apart = v ^ right
            same = sum(((apart >> np.uint64(8 * i)) & np.uint64(255)) == 0 for i in range(8))
            near = right[same >= least]
            for u in near[np.bitwise_count(v ^ near) <= max_bits].tolist():
                p, q = find(int(v)), find(u)
                if p != q:
                    root[p] = q
                    links.append((int(v), u))
        found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return pairs.union(long.groupBy("key", "i", "j").applyInPandas(connect, "a long, b long")).distinct()


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle: int = 4,
                    max_bits: int = 4, list_rows: int = LIST) -> DataFrame:
    """(``id_col``, ``fingerprint``, ``component_id``) for each row of ``docs``, repeated rows included.

    ``component_id`` is the smallest id that links of at most ``max_bits`` bits reach, the row's own
    included. Null and empty texts have fingerprint 0 and are linked like any other. A null id never
    names a component; one of null ids alone has a null ``component_id``.
    """
    rows = checkpointed(docs.select(F.col(id_col).alias("id"), fingerprint_of(F.col(text_col), shingle)
                                    .alias("fingerprint")))
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(close_pairs(prints.select("fingerprint"), max_bits, list_rows))
    tied = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = tied.groupBy("root").agg(F.min("first").alias("component_id"))
    of = tied.join(named, "root").select("fingerprint", "component_id")
    return rows.join(of, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
