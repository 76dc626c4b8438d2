"""Typing, cleaning and deduplication of the raw feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger import config
from roamledger.functions import (
    digits_only,
    month_label,
    parse_date,
    parse_timestamp,
    strip_quote,
    strip_text,
    to_number,
)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence = ("source_file", "row_no")) -> DataFrame:
    """Keep one row per key: the smallest by ``order`` (a total order, so the choice is deterministic).

    Implemented as an aggregate of ``min(struct(order..., row))`` rather than a ranking window, so it
    is partially aggregated before the shuffle and a key holding many rows never lands whole in one
    task's buffer.
    """
    cols = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in cols])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols]).select(*df.columns)


# ---------------------------------------------------------------- usage

def clean_usage(raw: DataFrame, lineage: Sequence[str] = ("source_file",)) -> DataFrame:
    """Type usage readings: digits of the SIM id, strict timestamp, KB (commas allowed) to MB.

    Drops rows with no timestamp or with missing, unreadable or negative usage; zero is kept. ``lineage`` names
    the raw columns to carry along.
    """
    mb = to_number(F.replace("usage_kb", F.lit(","), F.lit(""))) / F.lit(1024.0)
    # unpacked from one struct: conditions on the typed columns would otherwise move below them and parse each text again
    typed = F.struct(digits_only("sim_id").alias("sim_id"), F.col("area"), parse_timestamp("ts").alias("ts"), mb.alias("usage_mb"))
    out = raw.select(F.inline(F.array(typed)), *lineage)
    return out.filter(F.col("ts").isNotNull() & (F.col("usage_mb") >= 0)).withColumn(
        "usage_date", F.to_date("ts")
    ).select("sim_id", "area", "ts", "usage_date", "usage_mb", *lineage)


def dedup_usage(usage: DataFrame) -> DataFrame:
    """One reading per (sim_id, ts, area), nulls equal: the largest amount wins, then the smallest file."""
    best = usage.groupBy("sim_id", "ts", "area").agg(
        F.min(F.struct((-F.col("usage_mb")).alias("neg"), F.col("source_file"), F.col("usage_date"))).alias("b")
    )
    return best.select(
        "sim_id",
        "area",
        "ts",
        F.col("b.usage_date").alias("usage_date"),
        (-F.col("b.neg") + F.lit(0.0)).alias("usage_mb"),
        F.col("b.source_file").alias("source_file"),
    )


# ---------------------------------------------------------------- subscriptions

SUBSCRIPTION_KEY = ["sim_id", "package", "status", "start_ts", "end_ts"]


def typed_subscriptions(raw: DataFrame) -> DataFrame:
    """Subscriptions with typed columns; those without a package or a start are dropped."""
    return raw.select(
        digits_only("sim_id").alias("sim_id"),
        "package",
        "status",
        parse_timestamp("start_ts").alias("start_ts"),
        parse_timestamp("end_ts").alias("end_ts"),
        "source_file",
        "row_no",
    ).filter(F.col("package").isNotNull() & F.col("start_ts").isNotNull())


def clean_subscriptions(raw: DataFrame) -> DataFrame:
    """Type subscriptions and drop repeats equal on every cleaned column (first file row wins).

    ``span_days`` is the floored number of elapsed days plus one; null when the end is missing.
    """
    deduped = first_per_key(typed_subscriptions(raw), SUBSCRIPTION_KEY)
    return _with_span(deduped).select(*SUBSCRIPTION_KEY, "span_days", "source_file")


def _with_span(subscriptions: DataFrame) -> DataFrame:
    span = (F.floor(F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")) / F.lit(86400000000.0)) + 1)
    return subscriptions.withColumn("span_days", span.cast("int"))


def distinct_subscriptions(raw: DataFrame) -> DataFrame:
    """The rows of ``clean_subscriptions`` without their file, so that repeats are found in a hash table instead of by sorting."""
    return _with_span(typed_subscriptions(raw).select(*SUBSCRIPTION_KEY).distinct())


def split_by_status(subscriptions: DataFrame) -> DataFrame:
    """Mark each subscription expired (lower-cased status is exactly 'expired') or open."""
    return subscriptions.withColumn(
        "is_expired", F.coalesce(F.lower(F.col("status")) == F.lit("expired"), F.lit(False))
    )


def expired(subscriptions: DataFrame) -> DataFrame:
    return split_by_status(subscriptions).filter("is_expired").drop("is_expired")


def open_subscriptions(subscriptions: DataFrame) -> DataFrame:
    return split_by_status(subscriptions).filter(~F.col("is_expired")).drop("is_expired")


# ---------------------------------------------------------------- SKUs

def canonical_sku(col, rules: Sequence[tuple[str, str]] = config.ORDER_SKU_RULES):
    """Trim, upper-case and apply prefix rewrites in sequence."""
    c = F.upper(strip_text(col))
    for pattern, replacement in rules:
        c = F.regexp_replace(c, pattern, replacement)
    return c


# ---------------------------------------------------------------- orders

def typed_orders(raw: DataFrame) -> DataFrame:
    """Order rows with typed columns; none is dropped."""
    return raw.select(
        strip_text("channel").alias("channel"),
        F.upper(strip_text("status")).alias("status"),
        strip_quote("invoice").alias("invoice"),
        strip_quote("sim_id").alias("sim_id"),
        parse_timestamp(strip_text("order_ts")).alias("order_ts"),
        strip_text("product_type").alias("product_type"),
        F.upper(strip_text("sku")).alias("sku_original"),
        strip_text("product_name").alias("product_name"),
        F.coalesce(to_number(strip_text("price")), F.lit(0.0)).alias("price"),
        "source_file",
        "row_no",
    )


def order_choice() -> tuple[Column, ...]:
    """Which order of a SIM counts: a DONE one first, then the latest, then the first file row."""
    done_first = F.when(F.col("status") == "DONE", 0).otherwise(1)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    newest_first = F.coalesce(F.timestamp_diff("MICROSECOND", F.col("order_ts"), epoch), F.lit(2**62))
    return done_first, newest_first, F.col("source_file"), F.col("row_no")


def is_own_order(valid_prefixes: Sequence[str] = config.VALID_ORDER_SKU_PREFIXES,
                 id_prefix: str = config.SIM_ID_PREFIX) -> Column:
    """Whether an order is for a telecom SIM and one of the reseller's own SKUs."""
    sku = reduce(or_, [F.col("sku_original").startswith(p) for p in valid_prefixes])
    return F.coalesce(F.col("sim_id").startswith(id_prefix) & sku, F.lit(False))


def clean_orders(
    raw: DataFrame,
    sku_rules: Sequence[tuple[str, str]] = config.ORDER_SKU_RULES,
    valid_prefixes: Sequence[str] = config.VALID_ORDER_SKU_PREFIXES,
    id_prefix: str = config.SIM_ID_PREFIX,
    key: Sequence[str] = ("sim_id",),
) -> DataFrame:
    """One typed order per SIM from the order export.

    ``shop_rows`` counts the raw rows of a Shopify invoice (for splitting invoice totals). Per SIM the
    surviving row is a DONE order first, then the latest order time, then the first file row.
    """
    t = typed_orders(raw)
    is_shop = F.lower(F.col("channel")).contains("shopify")
    inv_rows = t.groupBy(F.col("invoice").alias("_inv")).agg(F.count(F.lit(1)).alias("_inv_rows"))
    t = t.join(inv_rows, F.col("invoice").eqNullSafe(F.col("_inv")), "left").drop("_inv")
    t = t.withColumn("shop_rows", F.when(is_shop, F.col("_inv_rows"))).drop("_inv_rows")
    one = first_per_key(t, list(key), order=order_choice()).filter(is_own_order(valid_prefixes, id_prefix))
    sku = F.col("sku_original")
    for pattern, replacement in sku_rules:
        sku = F.regexp_replace(sku, pattern, replacement)
    return one.select(
        "channel",
        "status",
        "invoice",
        "sim_id",
        "order_ts",
        month_label("order_ts").alias("month"),
        F.when(F.col("sku_original").startswith("GM-GK-"), F.lit("Simcard")).otherwise(F.col("product_type")).alias(
            "product_type"
        ),
        "sku_original",
        sku.alias("sku"),
        "product_name",
        "price",
        "shop_rows",
    )


def typed_legacy_orders(raw: DataFrame) -> DataFrame:
    """Historical orders with cleaned ids, upper-cased SKU and strict date; none is dropped."""
    return raw.select(
        strip_quote("invoice").alias("invoice"),
        strip_quote("sim_id").alias("sim_id"),
        F.upper(strip_text("sku")).alias("sku"),
        parse_date("order_date").alias("order_date"),
        "source_file",
        "row_no",
    )


def clean_legacy_orders(raw: DataFrame) -> DataFrame:
    """Historical orders, the first file row per (invoice, SIM)."""
    return first_per_key(typed_legacy_orders(raw), ["invoice", "sim_id"]).select("invoice", "sim_id", "sku", "order_date")


def typed_shopee_settlements(
    raw: DataFrame, sku_rules: Sequence[tuple[str, str]] = config.MARKETPLACE_SKU_RULES
) -> DataFrame:
    """Shopee payouts: '.' thousands marks removed; an unreadable amount is 0 and kept; refund flag."""
    return raw.select(
        strip_text("invoice").alias("invoice"),
        canonical_sku("sku", sku_rules).alias("sku"),
        F.coalesce(to_number(F.regexp_replace("revenue", r"\.", "")), F.lit(0.0)).alias("revenue"),
        (strip_text("status") == F.lit("Permintaan Disetujui")).alias("refund"),
        "source_file",
        "row_no",
    ).withColumn("refund", F.coalesce("refund", F.lit(False)))


def clean_shopee_settlements(
    raw: DataFrame, sku_rules: Sequence[tuple[str, str]] = config.MARKETPLACE_SKU_RULES
) -> DataFrame:
    """Shopee payouts, the first file row per (invoice, SKU)."""
    return first_per_key(typed_shopee_settlements(raw, sku_rules), ["invoice", "sku"]).select(
        "invoice", "sku", "revenue", "refund")


def typed_tokopedia_settlements(
    raw: DataFrame, sku_rules: Sequence[tuple[str, str]] = config.MARKETPLACE_SKU_RULES
) -> DataFrame:
    """Tokopedia payouts with a readable positive amount."""
    return raw.select(
        strip_text("invoice").alias("invoice"),
        canonical_sku("sku", sku_rules).alias("sku"),
        to_number("revenue").alias("revenue"),
        "source_file",
        "row_no",
    ).filter(F.col("revenue") > 0)


def clean_tokopedia_settlements(
    raw: DataFrame, sku_rules: Sequence[tuple[str, str]] = config.MARKETPLACE_SKU_RULES
) -> DataFrame:
    """Tokopedia payouts, the first file row with a positive amount per (invoice, SKU)."""
    return first_per_key(typed_tokopedia_settlements(raw, sku_rules), ["invoice", "sku"]).select(
        "invoice", "sku", "revenue")


def filter_period(df: DataFrame, start=None, end=None, ts_col: str = "order_ts") -> DataFrame:
    """Inclusive order-date bounds; the end bound is midnight of the end day, null times fail any bound."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts_col) >= F.lit(str(start)).cast("date").cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(ts_col) <= F.lit(str(end)).cast("date").cast("timestamp_ntz"))
    return df.filter(F.coalesce(cond, F.lit(False)))
