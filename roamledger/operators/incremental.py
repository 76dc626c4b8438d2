"""Incremental table maintenance. Each function returns the next state of a stored table, so running
it again with the same input changes nothing. All are set-based joins; no row-by-row updates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamledger import config
from roamledger.functions import digits_only, round_half_up_decimal
from roamledger.operators.model import join_null_safe


def _null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def new_rows(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
             prune_keys: Sequence[str] = ()) -> DataFrame:
    """Batch rows whose key (nulls equal) is not stored yet.

    ``prune_keys`` are extra plain-equality keys implied by the key (such as the usage date of a
    reading time).
    """
    if target is None:
        return batch
    cols = list(dict.fromkeys(list(keys) + list(prune_keys)))
    stored = target.select(*cols)
    cond = _null_safe_match(batch, stored, keys)
    for k in prune_keys:
        cond = cond & (batch[k] == stored[k])
    return batch.join(stored, cond, "left_anti")


def partitions_of(target: DataFrame | None, batch: DataFrame, column: str) -> DataFrame | None:
    """The stored rows whose partition ``column`` (a date) has a value that occurs in ``batch``.

    The dates of a batch, at most one for each day of its history, become a filter on the table's partitions,
    so nothing else of the table is read.
    """
    if target is None:
        return None
    dates = sorted(r[0] for r in batch.select(column).distinct().collect() if r[0] is not None)
    return target.filter(F.col(column).isin(dates) if dates else F.lit(False))


def append_new(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Next state of a table: stored rows plus batch rows with unseen keys (nulls equal); stored rows win.

    The batch is not deduplicated on the key here; callers deduplicate where their feed requires it.
    """
    if target is None:
        return batch
    return target.unionByName(new_rows(target, batch, keys).select(*target.columns))


FACT_REPAIR_COLUMNS = ["package", "usage_mb", "quota_mb", "ratio", "cost_cny", "cost_idr"]


def repair_upsert(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str] = ("sim_id", "start_ts"),
                  columns: Sequence[str] = FACT_REPAIR_COLUMNS) -> DataFrame:
    """Upsert facts: insert new keys; repair a stored row only if it is empty or unknown.

    A stored row takes the batch values when its usage_mb or quota_mb is null or 0, or its package
    contains 'unk' in any case; otherwise it stays. Repeated batch keys: the first by package.
    """
    keys = list(keys)
    cols = keys + list(columns)
    w = Window.partitionBy(*keys).orderBy(F.col("package").asc_nulls_last(), *[F.col(c) for c in columns if c != "package"])
    b = batch.select(*cols).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    if stored is None:
        return b
    s = stored.select(*cols)
    sa, ba = s.alias("s"), b.alias("b")
    j = sa.join(ba, _null_safe_match(sa, ba, keys), "full_outer")
    in_store = reduce(lambda a, c: a | c, [F.col(f"s.{k}").isNotNull() for k in keys])
    needs = (
        F.coalesce(F.col("s.usage_mb"), F.lit(0.0)) == 0
    ) | (F.coalesce(F.col("s.quota_mb"), F.lit(0)) == 0) | F.coalesce(
        F.lower(F.col("s.package")).contains("unk"), F.lit(False))
    has_batch = reduce(lambda a, c: a | c, [F.col(f"b.{k}").isNotNull() for k in keys])
    out = []
    for k in keys:
        out.append(F.when(in_store, F.col(f"s.{k}")).otherwise(F.col(f"b.{k}")).alias(k))
    for c in columns:
        out.append(
            F.when(~in_store, F.col(f"b.{c}"))
            .when(needs & has_batch, F.col(f"b.{c}"))
            .otherwise(F.col(f"s.{c}"))
            .alias(c)
        )
    return j.select(*out)


def revalue(facts: DataFrame, fx: float = config.FX_IDR_PER_CNY, tolerance: float = 0.01) -> DataFrame:
    """Recompute IDR from CNY (half up, 2 places, decimal) where CNY > 0 and stored IDR is off."""
    exact = lambda c: c.cast("decimal(24,6)")  # both factors first: their product as doubles can fall below a tie
    target = round_half_up_decimal(exact(F.col("cost_cny")) * exact(F.lit(fx)), 2)
    off = (F.col("cost_cny") > 0) & (
        F.abs(F.coalesce(F.col("cost_idr"), F.lit(0.0)) - F.col("cost_cny") * F.lit(fx)) > F.lit(tolerance)
    )
    return facts.withColumn("cost_idr", F.when(off, target).otherwise(F.col("cost_idr")))


def backfill_cost(facts: DataFrame, costs: DataFrame, keys: Sequence[str] = ("sim_id", "start_ts")) -> DataFrame:
    """Overwrite fact costs with freshly computed ones; facts without a computed cost keep theirs."""
    c = costs.select(*keys, F.col("cost_cny").alias("_cny"), F.col("cost_idr").alias("_idr"))
    j = join_null_safe(facts, c, keys)
    has = F.col("_cny").isNotNull() | F.col("_idr").isNotNull()
    return j.withColumn("cost_cny", F.when(has, F.col("_cny")).otherwise(F.col("cost_cny"))).withColumn(
        "cost_idr", F.when(has, F.col("_idr")).otherwise(F.col("cost_idr"))
    ).drop("_cny", "_idr")


def cost_coverage(facts: DataFrame) -> DataFrame:
    """All rows, rows with cost_idr > 0, and rows with cost_idr 0 or null."""
    return facts.agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(F.col("cost_idr") > 0).alias("costed"),
        F.count_if(F.coalesce(F.col("cost_idr"), F.lit(0.0)) == 0).alias("zero_cost"),
    )


BACKLOG_COLUMNS = ["channel", "invoice", "sim_id", "sku", "product_name", "product_type", "order_ts", "price",
                   "reason", "resolved"]
OPEN_REASONS = ["ACTIVE", "NO_ORDER_DATA"]


def update_backlog(backlog: DataFrame | None, unmatched: DataFrame, facts: DataFrame) -> DataFrame:
    """Insert unseen unmatched (invoice, sim_id) rows unresolved; resolve open ACTIVE / NO_ORDER_DATA
    rows once a fact with a non-null cost has the same SIM and exactly the same SKU."""
    new = unmatched.filter(F.col("reason").isin(OPEN_REASONS)).withColumn("resolved", F.lit(False))
    new = new.select(*BACKLOG_COLUMNS)
    merged = append_new(backlog, new, ["invoice", "sim_id"])
    costed = facts.filter(F.col("cost_cny").isNotNull() & (F.col("sim_id") != "")).select(
        F.col("sim_id").alias("_sim"), F.col("sku").alias("_sku")).distinct()
    costed = costed.withColumn("_hit", F.lit(True))
    j = merged.join(costed, (digits_only("sim_id") == F.col("_sim")) & (F.col("sku") == F.col("_sku")), "left")
    resolve = (~F.col("resolved")) & F.col("reason").isin(OPEN_REASONS) & F.coalesce(F.col("_hit"), F.lit(False))
    return j.withColumn("resolved", F.col("resolved") | resolve).select(*BACKLOG_COLUMNS)
