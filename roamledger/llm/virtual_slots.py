"""Sharding through fixed virtual slots.

A record's id picks one of a few thousand slots for good. A small stored map says which shard holds each
slot. Balancing shards, or adding some, edits the map and moves only the slots that must move; the map's
earlier versions stay, so that readers of an older layout still find their records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamledger.sources.store import TableStore, checkpointed

SLOTS = 8192


def slot_of(*keys: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from its key columns alone."""
    return F.pmod(F.xxhash64(*keys, F.lit("slot")), F.lit(slots)).cast("int")


def edited(shard_of: dict[int, int], load: dict[int, int], shards: int, slots: int) -> dict[int, int]:
    """The map with its loads balanced over ``shards`` shards, moving few slots.

    Slots without a shard, or whose shard no longer exists, go to the emptiest one, largest first. Then, again
    and again, the fullest shard hands the emptiest one the slot that brings both closest, or swaps two slots
    where that helps more.
    """
    held: dict[int, list[int]] = {s: [] for s in range(shards)}
    total = dict.fromkeys(range(shards), 0)
    homeless = []
    for slot in range(slots):
        shard = shard_of.get(slot)
        if shard in held:
            held[shard].append(slot)
            total[shard] += load.get(slot, 0)
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: (-load.get(s, 0), s)):
        shard = min(total, key=lambda s: (total[s], s))
        held[shard].append(slot)
        total[shard] += load.get(slot, 0)
    while shards > 1:
        full, empty = (f(total, key=lambda s: (total[s], s)) for f in (max, min))
        gap = total[full] - total[empty]
        give = [s for s in held[full] if 0 < load.get(s, 0) < gap]
        move = min(give, key=lambda s: (abs(gap - 2 * load[s]), s), default=None)
        back = None
        if move is None or abs(gap - 2 * load[move]) > gap // 2:
            move, back = _swap(held[full], held[empty], load, gap) or (move, None)
        if move is None:
            break
        for slot, a, b in ((move, full, empty), (back, empty, full)):
            if slot is not None:
                held[a].remove(slot)
                held[b].append(slot)
                total[a] -= load.get(slot, 0)
                total[b] += load.get(slot, 0)
    return {slot: shard for shard, slots in held.items() for slot in slots}


def _swap(full: list[int], empty: list[int], load: dict[int, int], gap: int) -> tuple[int, int] | None:
    """The slots of two shards whose exchange narrows the gap between them the most, if any does."""
    best, found = gap, None
    theirs = sorted(empty, key=lambda s: (load.get(s, 0), s))
    at = 0
    for mine in sorted(full, key=lambda s: (load.get(s, 0), s)):
        want = load.get(mine, 0) - gap / 2
        while at + 1 < len(theirs) and load.get(theirs[at + 1], 0) <= want:
            at += 1
        for other in theirs[at: at + 2]:
            left = abs(gap - 2 * (load.get(mine, 0) - load.get(other, 0)))
            if left < best:
                best, found = left, (mine, other)
    return found


class SlotMap:
    """The versioned slot-to-shard map, stored as a table under ``root``."""

    TABLE = "slot_map"

    def __init__(self, spark: SparkSession, root: str, slots: int = SLOTS):
        self.spark, self.store, self.slots = spark, TableStore(spark, root), slots

    def current(self) -> dict[int, int]:
        """The newest version; empty before the first one."""
        table = self.store.read(self.TABLE)
        return {r.slot: r.shard for r in table.collect()} if table else {}

    def rebalance(self, load: dict[int, int], shards: int) -> DataFrame:
        """Stores and returns the map edited for these loads and this number of shards."""
        rows = sorted(edited(self.current(), load, shards, self.slots).items())
        schema = T.StructType([T.StructField("slot", T.IntegerType()), T.StructField("shard", T.IntegerType())])
        return self.store.write(self.TABLE, self.spark.createDataFrame(rows, schema).coalesce(1))


def slot_loads(records: DataFrame, size_col: str, slot_col: str = "slot") -> dict[int, int]:
    """Summed sizes by slot: at most one number for each slot reaches the driver."""
    return {r[0]: int(r[1] or 0) for r in records.groupBy(slot_col).agg(F.sum(size_col)).collect()}


def assign_shards(records: DataFrame, slot_map: SlotMap, keys: list[str], size_col: str, shards: int) -> DataFrame:
    """``records`` with ``virtual_slot``, ``shard`` and ``position``, after the map is rebalanced for their sizes.

    ``position`` counts each shard's records from 0 without gaps. Records with equal keys share a slot, null
    keys included. Positions come from counts by (shard, partition), so that no shard is sorted in one task.
    Columns of ``records`` named like the new ones are replaced.
    """
    rows = checkpointed(records.withColumn("virtual_slot", slot_of(*keys, slots=slot_map.slots)))
    table = slot_map.rebalance(slot_loads(rows, size_col, "virtual_slot"), shards)
    # the map has one row for each slot, a fixed number
    placed = rows.drop("shard", "position").join(
        F.broadcast(table.withColumnRenamed("slot", "virtual_slot")), "virtual_slot")
    return numbered(placed, "shard", "position")


def numbered(rows: DataFrame, group: str, out: str) -> DataFrame:
    """Numbers the rows of each group from 0 in column ``out``; ``rows`` must be checkpointed."""
    row = F.monotonically_increasing_id()
    rows = checkpointed(rows.withColumn("_row", row)).withColumn("_part", F.shiftright("_row", 33))
    counts = rows.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(group, "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_row")) - 1
    return (rows.withColumn("_within", within).join(offsets, [group, "_part"])
            .withColumn(out, (F.col("_before") + F.col("_within")).cast("long"))
            .drop("_row", "_part", "_n", "_before", "_within"))
