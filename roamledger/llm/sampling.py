"""Bounded, repeatable samples of labelled rows, for fitting models on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold 0 to ``folds`` - 1 of a row: the CRC-32 of its id's text; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def balanced_priority(rows: DataFrame, label: str, keys: list[str], size: int) -> DataFrame:
    """Rows that can be in a sample of ``size`` with labels as even as they come, with their ``priority``.

    Returns about ``size`` rows, whatever the input; ``lowest`` bounds them exactly once the caller has
    cut them to what it needs. Rows with a null label are left out. Which rows are taken depends on the
    hash of ``keys`` alone, not on partitions or order. With more labels than ``size``, the commonest are learned.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(F.desc("count"), label).limit(size).collect()
    left, share, quota = size, len(counts), 0.0
    for n in sorted(r[1] for r in counts):  # labels with few rows leave their share to the others
        quota = max(quota, left / share)
        left, share = left - min(n, left / share), share - 1
    # at most as many labels as the sample has rows
    kind = rows.schema[label].dataType.simpleString()
    sizes = rows.sparkSession.createDataFrame([tuple(r) for r in counts], f"_label {kind}, _rows long")
    u = F.pmod(F.xxhash64(*keys, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(sizes), F.col(label) == F.col("_label")).withColumn("priority", u * F.col("_rows")).drop(
        "_label", "_rows").where(F.col("priority") < quota)


def lowest(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of lowest priority (each task keeps that many at most; nothing is shuffled)."""
    return rows.orderBy("priority").limit(size)
