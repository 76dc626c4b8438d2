"""Raw feed rows that cleaning drops, with the reason, so that bad exports can be mended at their source."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger.operators import clean

LINEAGE = ["source_file", "row_no"]


@dataclass(frozen=True)
class Feed:
    """How a feed is cleaned: ``typed`` drops rows that are bad by themselves, then one row per ``key`` stays.

    ``choice`` orders the rows of a key, the best first. ``last`` is a test that the chosen row must still pass.
    """

    typed: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    choice: Callable[[], Sequence[Column]] = lambda: ()
    last: Callable[[], Column] = lambda: F.lit(True)


FEEDS = {
    "usage_raw": Feed(lambda raw: clean.clean_usage(raw, LINEAGE), ["sim_id", "ts", "area"], lambda: [-F.col("usage_mb")]),
    "subscription_raw": Feed(clean.typed_subscriptions, clean.SUBSCRIPTION_KEY),
    "order_export": Feed(clean.typed_orders, ["sim_id"], clean.order_choice, clean.is_own_order),
    "legacy_order": Feed(clean.typed_legacy_orders, ["invoice", "sim_id"]),
    "shopee_settlement": Feed(clean.typed_shopee_settlements, ["invoice", "sku"]),
    "tokopedia_settlement": Feed(clean.typed_tokopedia_settlements, ["invoice", "sku"]),
}


def dropped_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """The rows of ``raw``, as exported, that cleaning doesn't keep, with their ``reason``.

    ``INVALID`` rows would be dropped even if they were the feed's only one; for a ``REPEAT`` another row of the
    same key was chosen. Rows are told apart by file and row number.
    """
    typed = feed.typed(raw).withColumn("_valid", feed.last())
    order = [c.alias(f"_o{i}") for i, c in enumerate(feed.choice())]
    best = typed.groupBy(*feed.key).agg(F.min(F.struct(*order, *LINEAGE, "_valid")).alias("b"))
    kept = best.where("b._valid").select("b.source_file", "b.row_no", F.lit("KEPT").alias("_fate"))
    fates = typed.where("_valid").select(*LINEAGE, F.lit("REPEAT").alias("_fate")).union(kept)
    # of a kept row's two fates the smaller one, KEPT, counts
    fate = fates.groupBy(*LINEAGE).agg(F.min("_fate").alias("_fate"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in LINEAGE]
    reason = F.coalesce("_fate", F.lit("INVALID"))
    return raw.alias("r").join(fate.alias("f"), same, "left").where(reason != "KEPT").select("r.*", reason.alias("reason"))
