"""Audit tables over a price book, as one long table of (check, key, value) rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rows(df: DataFrame, check: str, key, value) -> DataFrame:
    return df.select(F.lit(check).alias("check"), key.cast("string").alias("key"), value.cast("double").alias("value"))


def price_audit(book: DataFrame, final: DataFrame, dest_rates: DataFrame,
                stages: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Rate sources, uplift and margin by plan type, premium-to-base ratios, fixes per stage and a
    strict tier-order check of daily ladders."""
    parts = []
    src = dest_rates.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    parts.append(_rows(src, "destinations_by_rate_source", F.col("source"), F.col("n")))
    by_type = book.groupBy("plan_type").agg(
        F.avg("uplift_flat").alias("u"), F.avg("margin_flat").alias("m"),
        F.avg(F.when(F.col("uplift_flat") > 0, 1.0).otherwise(0.0)).alias("s"))
    parts.append(_rows(by_type, "mean_uplift_flat", F.col("plan_type"), F.col("u")))
    parts.append(_rows(by_type, "mean_margin_flat", F.col("plan_type"), F.col("m")))
    parts.append(_rows(by_type, "share_lifted", F.col("plan_type"), F.col("s")))
    prem = book.filter(F.col("dest").endswith("MAX")).select(
        "dest", "days", "quota", "plan_type", F.col("price_flat").alias("pm"),
        F.concat(F.expr("substring(dest, 1, length(dest) - 3)"), F.lit("PLUS")).alias("base"))
    base = book.select(F.col("dest").alias("base"), "days", "quota", "plan_type", F.col("price_flat").alias("pb"))
    pb = prem.join(base, ["base", "days", "quota", "plan_type"]).groupBy("dest").agg(
        F.avg(F.col("pm") / F.col("pb")).alias("mean_ratio"), F.min(F.col("pm") / F.col("pb")).alias("min_ratio"),
        F.count_if(F.col("pm") < F.col("pb")).alias("cheaper"), F.count_if(F.col("pm") == F.col("pb")).alias("equal"))
    for c in ["mean_ratio", "min_ratio", "cheaper", "equal"]:
        parts.append(_rows(pb, f"premium_{c}", F.col("dest"), F.col(c)))
    if stages:
        names = list(stages)
        for before, after in zip(names, names[1:]):
            a = stages[before].select("sku", F.col("price_flat").alias("x"))
            b = stages[after].select("sku", F.col("price_flat").alias("y"))
            n = a.join(b, "sku").agg(F.count_if(F.col("x") != F.col("y")).alias("n"))
            parts.append(_rows(n, "fixes_flat", F.lit(after), F.col("n")))
    w = Window.partitionBy("dest", "days").orderBy("tier_gb")
    daily = final.filter((F.col("plan_type") == "daily") & F.col("known_tier")).withColumn(
        "_prev", F.lag("price_flat").over(w))
    bad = daily.agg(F.count_if(F.col("_prev").isNotNull() & (F.col("price_flat") <= F.col("_prev"))).alias("n"))
    parts.append(_rows(bad, "daily_tier_order_violations", F.lit("all"), F.col("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_changes(old: DataFrame, new: DataFrame, names: Sequence[str], kinds: Sequence[str] = ("flat", "sim", "esim")) -> DataFrame:
    """Per SKU and price kind that differs between two versions, the change and the step with the largest part in it.

    Both tables hold ``steps``, the prices after each of ``names``. A step's part is the change it makes in the new
    version minus that in the old one; the parts add up to the whole change. Of equal parts, the earliest counts.
    """
    both = old.select("sku", F.col("steps").alias("a")).join(new.select("sku", F.col("steps").alias("b")), "sku", "full")
    prices = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col("a")[f"price_{k}"].alias("a"), F.col("b")[f"price_{k}"].alias("b"))
                                 for k in kinds]))
    rows = both.select("sku", prices.alias("p")).select("sku", "p.*")
    rows = rows.withColumn("old_price", F.element_at("a", -1)).withColumn("new_price", F.element_at("b", -1))
    change = F.col("new_price") - F.col("old_price")
    gap = F.zip_with("b", "a", lambda b, a: (b - a) * F.signum(change))
    part = F.transform(gap, lambda g, i: g - F.when(i > 0, F.get(gap, i - 1)).otherwise(0.0))
    stage = F.element_at(F.array(*map(F.lit, names)), F.array_position(part, F.array_max(part)).cast("int"))
    status = F.when(F.col("old_price").isNull(), "added").when(F.col("new_price").isNull(), "removed").otherwise("changed")
    return rows.where(~F.col("old_price").eqNullSafe(F.col("new_price"))).select(
        "sku", "kind", status.alias("status"), "old_price", "new_price", change.alias("change"),
        F.when(change.isNotNull(), stage).alias("stage"))
