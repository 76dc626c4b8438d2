"""Exact duplicates among documents, found with counting quotient filters.

A counting quotient filter keeps each fingerprint as a quotient, which is a place in a bitmap, and a remainder
stored in order, with a counter for those that occur more than once. Each task builds filters of its own rows.
Filters hold whole fingerprints, so they merge without loss: their remainders are merged in order and equal ones
add up. Only documents whose fingerprint counts more than one have their texts compared, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger.sources.store import checkpointed

#: Fingerprints of one merged filter, rows of one joined group and fingerprints sent to every task, at most.
FILTER_ROWS, GROUP_ROWS, BROADCAST_ROWS = 1 << 20, 1 << 16, 1 << 21


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def build_filter(prints: np.ndarray, counts: np.ndarray) -> dict[str, bytes | int]:
    """The filter of rising, distinct unsigned 64-bit ``prints``.

    ``quotient_bits`` leading bits of a fingerprint are its quotient. ``occupied`` marks the quotients in use and
    ``run_ends`` the last remainder of each; ``counters`` follow the marks in ``repeated``.
    """
    bits = min(max(len(prints) - 1, 1).bit_length(), 31)
    quotient, width = prints >> np.uint64(64 - bits), (64 - bits + 7) // 8
    used = np.zeros(1 << bits, bool)
    used[quotient] = True
    remainder = prints & np.uint64((1 << (64 - bits)) - 1)
    return {"quotient_bits": bits, "rows": len(prints), "occupied": np.packbits(used).tobytes(),
            "run_ends": np.packbits(np.append(quotient[1:] != quotient[:-1], True)).tobytes(),
            "remainders": np.ascontiguousarray(remainder.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes(),
            "repeated": np.packbits(counts > 1).tobytes(), "counters": counts[counts > 1].astype("<i8").tobytes()}


FILTER_SCHEMA = ("quotient_bits int, rows int, occupied binary, run_ends binary, remainders binary, repeated binary, "
                 "counters binary")


def read_filter(f) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter in rising order, and how often each occurs."""
    bits, rows = int(f.quotient_bits), int(f.rows)
    flags = lambda data, n: np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)
    runs = np.concatenate([[0], np.cumsum(flags(f.run_ends, rows))[:-1]])
    quotient = np.flatnonzero(flags(f.occupied, 1 << bits))[runs].astype(np.uint64)
    bytes_ = np.zeros((rows, 8), np.uint8)
    bytes_[:, : (64 - bits + 7) // 8] = np.frombuffer(f.remainders, np.uint8).reshape(rows, -1)
    counts = np.ones(rows, np.int64)
    counts[flags(f.repeated, rows)] = np.frombuffer(f.counters, "<i8")
    return (quotient << np.uint64(64 - bits)) | bytes_.view("<u8").ravel(), counts


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts of several filters as those of one."""
    prints, counts = (np.concatenate(part) for part in zip(*filters))
    order = np.argsort(prints, kind="stable")  # sorted runs, which this merges
    prints = prints[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    return prints[first], np.add.reduceat(counts[order], first)


def repeated_fingerprints(prints: DataFrame, rows: int, filter_rows: int = FILTER_ROWS) -> DataFrame:
    """(``fingerprint``, ``copies``) for each value that occurs more than once in the column ``fingerprint``.

    A task's filter is sent in slices by leading bits, so many that a merged slice of ``rows`` rows in all holds about
    ``filter_rows`` fingerprints. A common fingerprint takes one entry in the filter of each task.
    """
    slice_bits = max(0, (rows // filter_rows).bit_length())

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for b in batches:
            held.append(np.unique(b.fingerprint.to_numpy(np.int64).view(np.uint64), return_counts=True))
            if sum(len(p) for p, _ in held) > 4 * filter_rows:
                held = [merge(held)]
            if len(held) == 1 and len(held[0][0]) > 2 * filter_rows:
                yield from slices(*held.pop())
        if held:
            yield from slices(*merge(held))

    def slices(found: np.ndarray, counts: np.ndarray) -> Iterator[pd.DataFrame]:
        part = found >> np.uint64(64 - slice_bits) if slice_bits else np.zeros(len(found), np.uint64)
        cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
        for own, p, c in zip(part[np.append(0, cuts)], np.split(found, cuts), np.split(counts, cuts)):
            yield pd.DataFrame([{"slice": int(own), **build_filter(p, c)}])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        found, copies = merge([read_filter(f) for f in group.itertuples()])
        return pd.DataFrame({"fingerprint": found[copies > 1].view(np.int64), "copies": copies[copies > 1]})

    filters = prints.select("fingerprint").mapInPandas(build, f"slice long, {FILTER_SCHEMA}")
    return filters.groupBy("slice").applyInPandas(count, "fingerprint long, copies long")


def exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     broadcast_rows: int = BROADCAST_ROWS, filter_rows: int = FILTER_ROWS) -> DataFrame:
    """(``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``) for each row of ``docs``.

    Texts are equal if only their white space differs (see ``normalised``); null and empty texts are equal too. Of
    equal texts the row with the smallest id stays, a null id being last; of rows that repeat that id one stays.
    ``text_sha256`` is the hash of the normalised text. An empty table gives an empty result.

    Texts are moved between tasks only if their fingerprint repeats, and once per task at most. The repeated
    fingerprints go to every task while there are no more than ``broadcast_rows``, else they are joined.
    """
    text, order = normalised(F.col(text_col)), F.struct(F.col("id").isNull().alias("none"), "id", "row")
    rows = checkpointed(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                                    F.xxhash64(text).alias("fingerprint"), F.unhex(F.sha2(text, 256)).alias("sha")))
    repeated = checkpointed(repeated_fingerprints(rows, rows.count(), filter_rows))
    few = repeated.count() <= broadcast_rows

    def with_copies(df: DataFrame, how: str = "inner") -> DataFrame:
        """``df`` with the ``copies`` of each repeated fingerprint; a common one is joined in 16 parts."""
        if few:
            return df.join(F.broadcast(repeated), "fingerprint", how)
        spread = repeated.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(15))))
        return df.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(16)).cast("int")).join(
            spread, ["fingerprint", "part"], how).drop("part")

    # equal bytes, not equal hashes, make a group: its texts are compared here as keys
    texts = with_copies(docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("fingerprint", F.xxhash64("text")))
    groups = texts.groupBy("fingerprint", "copies", "text").agg(F.count("*").alias("group_size")).select(
        "fingerprint", "copies", F.unhex(F.sha2("text", 256)).alias("sha"), "group_size")
    suspects = with_copies(rows)
    first = suspects.groupBy("fingerprint", "sha").agg(F.min(order).alias("first"))
    # a large group's rows are joined in parts, each with its own copy of the group's one row
    parts = F.ceil(F.col("copies") / GROUP_ROWS).cast("int")
    known = groups.join(first, ["fingerprint", "sha"]).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    shared = suspects.withColumn("part", F.pmod("row", parts).cast("int")).join(
        known.drop("copies"), ["fingerprint", "sha", "part"]).select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("first.row") == F.col("row")).alias("kept"), "sha")
    single = with_copies(rows, "left").where("copies is null").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha")
    return shared.union(single).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept",
                                       F.lower(F.hex("sha")).alias("text_sha256"))
