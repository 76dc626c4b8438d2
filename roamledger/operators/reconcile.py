"""Margin reconciliation: marketplace orders priced from settlements, matched to the expired
subscription that bears their real cost, routed into accepted orders and exceptions, and summarised.

Every step is a set-based join or aggregate. Orders are at most a few per SIM (one export order per
SIM plus legacy rows), so the order-to-fact match is an equi-join on sim_id whose pairs per SIM stay
bounded by (orders of the SIM) x (facts of the SIM); the best candidate is chosen with a grouped
``min(struct)``, which is partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamledger import config
from roamledger.functions import (
    digits_only,
    month_label,
    month_start_of_label,
    round_half_even,
    strip_quote,
    strip_text,
    to_number,
)
from roamledger.operators.clean import first_per_key
from roamledger.operators.model import join_null_safe

#: Names one order; a null invoice is a value like any other.
ORDER_KEY = ["invoice", "sim_id"]

MATCH_LABELS = {1: "SKU_MATCH", 2: "SKU_FALLBACK", 3: "COUNTRY_MATCH"}


def _has(col: str, text: str) -> Column:
    """Case-insensitive 'contains'; a null column never matches."""
    return F.coalesce(F.lower(F.col(col)).contains(text.lower()), F.lit(False))


# ---------------------------------------------------------------- revenue and prices

def attach_revenue(orders: DataFrame, legacy: DataFrame, shopee: DataFrame, tokopedia: DataFrame) -> DataFrame:
    """Orders and legacy rows with their settlement revenue, joined on (invoice, sku).

    Export orders: a channel containing 'Shopee' takes the Shopee amount, 'Tokopedia' the Tokopedia
    amount, 0 when no payout row matches; other channels have null revenue. Legacy rows take the first
    positive of Shopee then Tokopedia, else 0, with channel 'Legacy'. ``refund`` is the Shopee
    approved-refund flag (false without a Shopee row).
    """
    sh = shopee.select("invoice", "sku", F.col("revenue").alias("_shopee"), F.col("refund").alias("_refund"))
    tk = tokopedia.select("invoice", "sku", F.col("revenue").alias("_tokped"))
    o = orders.join(sh, ["invoice", "sku"], "left").join(tk, ["invoice", "sku"], "left")
    rev = (
        F.when(_has("channel", "shopee"), F.coalesce("_shopee", F.lit(0.0)))
        .when(_has("channel", "tokopedia"), F.coalesce("_tokped", F.lit(0.0)))
    )
    o = o.select(
        F.lit("order").alias("source"),
        "channel", "invoice", "sim_id", "sku", "order_ts", "month", "product_type", "product_name", "price",
        "shop_rows", rev.alias("revenue"), F.coalesce("_refund", F.lit(False)).alias("refund"),
    )
    lg = legacy.join(sh, ["invoice", "sku"], "left").join(tk, ["invoice", "sku"], "left")
    lrev = F.when(F.col("_shopee") > 0, F.col("_shopee")).when(F.col("_tokped") > 0, F.col("_tokped")).otherwise(0.0)
    lg = lg.select(
        F.lit("legacy").alias("source"),
        F.lit("Legacy").alias("channel"),
        "invoice", "sim_id", "sku",
        F.col("order_date").cast("timestamp_ntz").alias("order_ts"),
        month_label("order_date").alias("month"),
        F.lit(None).cast("string").alias("product_type"),
        F.lit(None).cast("string").alias("product_name"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("long").alias("shop_rows"),
        lrev.alias("revenue"),
        F.coalesce("_refund", F.lit(False)).alias("refund"),
    )
    return o.unionByName(lg)


def allocate_order_total(orders: DataFrame, price_col: str = "price") -> DataFrame:
    """Shopify rows: per-unit price = max price of the (invoice, sku) ÷ the invoice's raw row count.

    With no raw row count, divides by the number of rows of that (invoice, sku). Rounded to whole IDR,
    half to even. Other channels are unchanged. The per-group figures come from an aggregate joined
    back, so a large invoice is combined map-side rather than buffered in one window.
    """
    shop = _has("channel", "shopify")
    g = (
        orders.filter(shop)
        .groupBy(F.col("invoice").alias("_inv"), F.col("sku").alias("_sku"))
        .agg(F.max(price_col).alias("_max"), F.count(F.lit(1)).alias("_n"))
    )
    on = F.col("invoice").eqNullSafe(F.col("_inv")) & F.col("sku").eqNullSafe(F.col("_sku"))
    j = orders.join(g, on, "left").drop("_inv", "_sku")
    unit = round_half_even(F.col("_max") / F.coalesce(F.col("shop_rows"), F.col("_n")).cast("double"), 0)
    return j.withColumn(price_col, F.when(shop, unit).otherwise(F.col(price_col))).drop("_max", "_n")


def sale_prices(attached: DataFrame) -> DataFrame:
    """The price each order was actually sold at, before manual review.

    Marketplace channels sell at their settlement revenue, legacy rows at theirs; Shopify invoice
    totals are split per unit; other channels keep the export price.
    """
    market = _has("channel", "shopee") | _has("channel", "tokopedia") | (F.col("source") == "legacy")
    priced = attached.withColumn("price", F.when(market, F.col("revenue")).otherwise(F.col("price")))
    return allocate_order_total(priced)


def clean_review_sheet(manual: DataFrame) -> DataFrame:
    """The reviewer sheet with trimmed ids; an empty or unreadable final price means not yet reviewed."""
    return manual.select(
        strip_quote("invoice").alias("invoice"),
        strip_text("sim_id").alias("sim_id"),
        to_number(strip_text("final_price")).alias("final_price"),
        "note",
        "source_file",
        "row_no",
    )


def review_queue(attached: DataFrame, queue: DataFrame) -> DataFrame:
    """Existing review entries unchanged, plus Shopee orders that need a manual price.

    A Shopee row qualifies with an approved refund (reason REFUND, checked first) or with no revenue
    (NO_REVENUE). Only (invoice, sim_id) pairs not yet in the queue are added, with no final price.
    """
    reason = F.when(F.col("refund"), F.lit("REFUND")).when(
        F.coalesce(F.col("revenue"), F.lit(0.0)) == 0, F.lit("NO_REVENUE"))
    need = (
        attached.filter(_has("channel", "shopee"))
        .select("invoice", "sim_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    need = need.groupBy("invoice", "sim_id").agg(F.min("reason").alias("reason"))
    existing = queue.select("invoice", "sim_id", F.lit(None).cast("string").alias("reason"), "final_price")
    ex_keys = existing.select("invoice", "sim_id")
    fresh = need.join(
        ex_keys, need["invoice"].eqNullSafe(ex_keys["invoice"]) & need["sim_id"].eqNullSafe(ex_keys["sim_id"]),
        "left_anti",
    ).select("invoice", "sim_id", "reason", F.lit(None).cast("double").alias("final_price"))
    return existing.unionByName(fresh)


def apply_overrides(orders: DataFrame, queue: DataFrame) -> DataFrame:
    """Replace prices with reviewer-entered final prices; rows never multiply.

    An order takes the final price of its own (invoice, sim_id) entry, else the first filled entry of
    its invoice by (source_file, row_no), else keeps its price. ``is_manual`` marks an override.
    """
    filled = queue.filter(F.col("final_price").isNotNull())
    own = first_per_key(filled.select("invoice", "sim_id", "final_price", "source_file", "row_no"),
                        ["invoice", "sim_id"]).select("invoice", "sim_id", F.col("final_price").alias("_own"))
    inv = first_per_key(filled.select("invoice", "final_price", "source_file", "row_no"), ["invoice"]).select(
        "invoice", F.col("final_price").alias("_inv"))
    j = orders.join(own, ["invoice", "sim_id"], "left").join(inv, "invoice", "left")
    manual = F.coalesce(F.col("_own"), F.col("_inv"))
    return j.withColumn("is_manual", manual.isNotNull()).withColumn(
        "price", F.coalesce(manual, F.col("price"))).drop("_own", "_inv")


def one_per_order(orders: DataFrame) -> DataFrame:
    """Orders without the legacy rows that the order export holds as well, by (invoice, SIM), nulls equal."""
    exported = orders.filter(F.col("source") == "order").select(*ORDER_KEY).withColumn("_exported", F.lit(True))
    legacy = F.col("source") == "legacy"
    marked = join_null_safe(orders, exported.distinct(), ORDER_KEY)
    return marked.filter(~legacy | F.col("_exported").isNull()).drop("_exported")


# ---------------------------------------------------------------- matching

def order_sku_parts(orders: DataFrame, sku_cat: DataFrame) -> DataFrame:
    """Orders with their SKU's destination and one-hop alias SKU."""
    parts = sku_cat.select("sku", F.col("dest").alias("order_dest"), "alias_sku")
    return orders.join(parts, "sku", "left")


def match_orders(orders: DataFrame, facts: DataFrame, labels: dict = MATCH_LABELS) -> DataFrame:
    """Ranked as-of match of each order to one expired subscription fact of the same SIM.

    Candidates share sim_id and rank 1 for the exact SKU, 2 for the order's alias SKU and 3 for the
    same destination; an order only uses its best rank. Within it the fact starting at or after the
    order time wins, then the smallest whole-day distance (floored), then the earliest start.
    Unmatched orders keep null fact columns. Input orders carry ``order_dest`` and ``alias_sku``.
    SIM ids are compared on their digits, so an order id written with dashes or spaces still matches.
    """
    f = facts.select(
        F.col("sim_id").alias("_sim"), F.col("sku").alias("_f_sku"), F.col("dest").alias("_f_dest"), "package", "start_ts", "end_ts",
        "cost_cny", "usage_mb", "quota_mb",
    ).filter(F.col("_sim") != "")  # an id without digits names no SIM
    o = orders.select(*ORDER_KEY, digits_only("sim_id").alias("_sim"), "sku", "order_dest", "alias_sku", "order_ts")
    cand = o.join(f, "_sim", "inner")
    rank = (
        F.when(F.col("_f_sku") == F.col("sku"), F.lit(1))
        .when(F.col("_f_sku") == F.col("alias_sku"), F.lit(2))
        .when(F.col("_f_dest") == F.col("order_dest"), F.lit(3))
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("start_ts"))
    dist = F.abs(F.floor(micros / F.lit(86400000000.0)))
    after = F.when(F.col("start_ts") >= F.col("order_ts"), F.lit(0)).otherwise(F.lit(1))
    cand = cand.withColumn("_rank", rank).filter(F.col("_rank").isNotNull())
    best = cand.groupBy(*ORDER_KEY).agg(
        F.min(
            F.struct(
                F.col("_rank").alias("rank"),
                after.alias("after"),
                F.coalesce(dist, F.lit(2**62)).alias("dist"),
                F.col("start_ts").alias("start_ts"),
                F.col("package").alias("package"),
                F.col("end_ts").alias("end_ts"),
                F.col("_f_sku").alias("fact_sku"),
                F.col("cost_cny").alias("cost_cny"),
                F.col("usage_mb").alias("usage_mb"),
                F.col("quota_mb").alias("quota_mb"),
            )
        ).alias("m")
    )
    label = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    j = join_null_safe(orders, best, ORDER_KEY)
    return j.select(
        *orders.columns,
        F.col("m.package").alias("package"),
        F.col("m.start_ts").alias("start_ts"),
        F.col("m.end_ts").alias("end_ts"),
        F.col("m.fact_sku").alias("fact_sku"),
        F.col("m.cost_cny").alias("cost_cny"),
        F.col("m.usage_mb").alias("usage_mb"),
        F.col("m.quota_mb").cast("long").alias("quota_mb"),
        F.try_element_at(label, F.col("m.rank")).alias("match_type"),
    )


def classify_matches(matched: DataFrame, open_skus: DataFrame) -> DataFrame:
    """Matched rows keep their match type; an unmatched order is ACTIVE when an open subscription has
    its SIM and its exact or alias SKU, else NO_ORDER_DATA. ``open_skus`` holds (sim_id, sku)."""
    keys = open_skus.select(F.col("sim_id").alias("_sim"), F.col("sku").alias("_osku")).distinct()
    keys = keys.filter(F.col("_sim") != "")
    unmatched = matched.filter(F.col("match_type").isNull()).select(
        *ORDER_KEY, digits_only("sim_id").alias("_sim"), "sku", "alias_sku")
    hits = (
        unmatched.join(keys, "_sim")
        .filter((F.col("_osku") == F.col("sku")) | (F.col("_osku") == F.col("alias_sku")))
        .select(*ORDER_KEY).distinct().withColumn("_active", F.lit(True))
    )
    j = join_null_safe(matched, hits, ORDER_KEY)
    status = F.coalesce(
        F.col("match_type"),
        F.when(F.col("_active"), F.lit("ACTIVE")).otherwise(F.lit("NO_ORDER_DATA")),
    )
    return j.withColumn("status", status).drop("_active")


SKU_PARTS = ["dest", "days", "quota"]


def match_diagnostics(classified: DataFrame, facts: DataFrame, open_subs: DataFrame,
                      packages: int = 5, candidates: int = 3) -> DataFrame:
    """Why an order found no subscription: one row per ACTIVE or NO_ORDER_DATA order.

    Tells whether its SIM is in the facts or the open plans, up to ``packages`` of the SIM's fact packages and
    SKUs, and up to ``candidates`` of its other SKUs with each part that differs from the ordered SKU. Lists
    are sorted, so they are deterministic.
    """
    tail = F.split("sku", "-", 4)
    tail = [F.when(F.size(tail) >= 4, F.get(tail, i)) for i in (2, 3)]
    failed = classified.filter(F.col("status").isin("ACTIVE", "NO_ORDER_DATA")).select(
        "invoice", "sim_id", digits_only("sim_id").alias("_sim"), "sku", F.col("order_dest").alias("dest"), "status",
        F.array("order_dest", *tail).alias("_ordered"))
    fact = facts.filter(F.col("sim_id") != "").select(F.col("sim_id").alias("_sim"), "package", "sku", F.array("dest", *tail).alias("parts"))
    per_sim = fact.join(failed.select("_sim").distinct(), "_sim", "left_semi").groupBy("_sim").agg(
        F.sort_array(F.collect_set("package")).alias("_packages"),
        F.sort_array(F.collect_set(F.struct("sku", "parts"))).alias("_skus"))
    opens = open_subs.select(F.col("sim_id").alias("_sim")).filter(F.col("_sim") != "").distinct().withColumn("_open", F.lit(True))
    j = failed.join(per_sim, "_sim", "left").join(opens, "_sim", "left")

    def differing(stored: Column) -> Column:
        each = [F.struct(F.lit(name).alias("part"), F.get("_ordered", i).alias("ordered"), F.get(stored["parts"], i).alias("stored"))
                for i, name in enumerate(SKU_PARTS)]
        return F.struct(stored["sku"].alias("sku"), F.filter(
            F.array(*each), lambda d: ~d["ordered"].eqNullSafe(d["stored"])).alias("differences"))

    near = F.filter(F.transform("_skus", differing), lambda c: F.size(c["differences"]) > 0)
    first = lambda found, n: F.coalesce(F.slice(found, 1, n), F.array())
    return j.select(
        "invoice", "sim_id", "sku", "dest", F.col("status").alias("reason"), F.col("_packages").isNotNull().alias("sim_in_facts"),
        F.coalesce("_open", F.lit(False)).alias("sim_in_open"), first(F.col("_packages"), packages).alias("packages"),
        first(F.transform("_skus", lambda s: s["sku"]), packages).alias("fact_skus"), first(near, candidates).alias("candidates"))


def suggest_aliases(classified: DataFrame, facts: DataFrame, aliases: DataFrame, examples: int = 3) -> DataFrame:
    """Destination alias proposals from failed matches whose SIM has facts under another destination.

    Per (ordered dest, stored dest) pair with differing dests: distinct SIMs, the first sorted distinct
    fact SKUs, and whether the pair is already aliased. For each ordered dest that has no alias yet,
    the pair with the most SIMs (ties: smallest stored dest) is proposed.
    """
    failed = classified.filter(F.col("status").isin("ACTIVE", "NO_ORDER_DATA")).select(
        digits_only("sim_id").alias("sim_id"), "order_dest").filter("order_dest is not null and sim_id <> ''").distinct()
    f = facts.select("sim_id", F.col("dest").alias("stored_dest"), F.col("sku").alias("f_sku"))
    pairs = failed.join(f, "sim_id").filter(F.col("order_dest") != F.col("stored_dest"))
    g = pairs.groupBy("order_dest", "stored_dest").agg(
        F.count_distinct("sim_id").alias("sims"),
        F.slice(F.sort_array(F.collect_set("f_sku")), 1, examples).alias("examples"),
    )
    al = aliases.select(F.col("dest").alias("order_dest"), F.col("alias_dest"))
    g = g.join(F.broadcast(al), "order_dest", "left")
    aliased = F.coalesce(F.col("alias_dest") == F.col("stored_dest"), F.lit(False))
    has_alias = F.col("alias_dest").isNotNull()
    # ties on sims go to the smallest stored dest: rank by (sims desc, stored_dest asc)
    top = g.filter(~has_alias).groupBy("order_dest").agg(
        F.min(F.struct((-F.col("sims")).alias("n"), F.col("stored_dest").alias("d"))).alias("_t")
    ).select("order_dest", F.col("_t.d").alias("_pick"))
    out = g.join(top, "order_dest", "left")
    return out.select(
        "order_dest", "stored_dest", "sims", "examples", aliased.alias("aliased"),
        F.coalesce(F.col("_pick") == F.col("stored_dest"), F.lit(False)).alias("proposed"),
    )


def route_orders(classified: DataFrame) -> DataFrame:
    """Accepted orders (cost > 0 and price > 0, reason null) and one row per exception reason.

    Reasons, all that apply: price 0 is FULL_REFUND when the price was entered manually, else
    HARGA_0_SETELAH_MERGE (zero after merging); no cost takes the match classification; a matched
    order with zero cost and a positive price is ZERO_COST.
    """
    price0 = F.col("price") == 0
    reasons = F.array(
        F.when(price0 & F.col("is_manual"), F.lit("FULL_REFUND")),
        F.when(price0 & ~F.col("is_manual"), F.lit("HARGA_0_SETELAH_MERGE")),
        F.when(F.col("cost_cny").isNull(), F.col("status")),
        F.when(F.col("cost_cny").isNotNull() & (F.col("cost_cny") == 0) & (F.col("price") > 0), F.lit("ZERO_COST")),
    )
    accepted = F.coalesce((F.col("cost_cny") > 0) & (F.col("price") > 0), F.lit(False))
    r = classified.withColumn("accepted", accepted).withColumn(
        "_reasons", F.filter(reasons, lambda x: x.isNotNull()))
    acc = r.filter("accepted").withColumn("reason", F.lit(None).cast("string"))
    exc = r.filter(~F.col("accepted")).withColumn("reason", F.explode("_reasons"))
    return acc.unionByName(exc).drop("_reasons")


# ---------------------------------------------------------------- per-order margins

def commission_rates(spark, commissions: Sequence[tuple] = config.COMMISSIONS) -> DataFrame:
    """(channel, product type) -> commission rate, keys lower-cased for case-insensitive matching."""
    return spark.createDataFrame(
        [(c.lower(), p.lower(), float(r)) for c, p, r in commissions],
        "_ch string, _pt string, commission_rate double",
    )


def margin_class(pct: Column, good: float = config.GOOD_MARGIN) -> Column:
    return F.when(pct < 0, F.lit("loss")).when(pct >= good, F.lit("good")).otherwise(F.lit("normal"))


def order_margins(accepted: DataFrame, rates: DataFrame, fx: float = config.FX_IDR_PER_CNY) -> DataFrame:
    """Per accepted order: IDR cost, commission, net revenue, margin, margin share and class."""
    j = accepted.join(
        F.broadcast(rates),
        (F.lower(strip_text("channel")) == F.col("_ch")) & (F.lower(strip_text("product_type")) == F.col("_pt")),
        "left",
    )
    rate = F.coalesce(F.col("commission_rate"), F.lit(0.0))
    cost_idr = round_half_even(round_half_even(F.col("cost_cny"), 2) * F.lit(fx), 2)
    commission = round_half_even(F.col("price") * rate, 2)
    net = round_half_even(F.col("price") - commission, 2)
    j = j.withColumn("cost_idr", cost_idr).withColumn("commission", commission).withColumn("net", net)
    j = j.withColumn("margin", round_half_even(F.col("net") - F.col("cost_idr"), 2))
    pct = F.when(F.col("net") > 0, round_half_even(F.col("margin") / F.col("net"), 4)).otherwise(F.lit(0.0))
    parts = F.split(F.col("sku"), "-")
    dest = F.when(F.size(parts) >= 2, F.get(parts, 1)).otherwise(F.lit("UNK"))
    ratio = round_half_even(F.try_divide(F.col("usage_mb"), F.when(F.col("quota_mb") != 0, F.col("quota_mb"))), 4)
    j = j.withColumn("margin_pct", pct)
    return j.select(
        "invoice", "sim_id", "channel", "sku", F.coalesce(dest, F.lit("UNK")).alias("dest"), "month",
        "product_type", "price", "cost_idr", "commission", "net", "margin", "margin_pct",
        margin_class(F.col("margin_pct")).alias("margin_class"), ratio.alias("usage_ratio"),
        "package", "start_ts", "end_ts", "order_ts", "cost_cny", "usage_mb", "quota_mb",
    )


def money_sum(col: str) -> Column:
    """Order-independent money sum: add as decimals, report as double."""
    return F.sum(F.col(col).cast("decimal(24,2)")).cast("double").alias(col if col != "price" else "gross")


def _exact_sums() -> list[Column]:
    return [money_sum(c) for c in ("price", "commission", "net", "cost_idr", "margin")]


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("margin_class") == "loss").alias("loss_rows"),
        F.count_if(F.col("margin_class") == "normal").alias("normal_rows"),
        F.count_if(F.col("margin_class") == "good").alias("good_rows"),
    ]


def _ratio_of_sums() -> Column:
    return round_half_even(F.try_divide(F.col("margin"), F.when(F.col("net") != 0, F.col("net"))), 4)


def margin_by_sku(margins: DataFrame) -> DataFrame:
    """Per SKU: distinct invoices, rows, money sums and the ratio-of-sums margin share and class."""
    g = margins.groupBy("sku").agg(
        F.count_distinct("invoice").alias("invoices"), F.count(F.lit(1)).alias("rows"), *_exact_sums())
    g = g.withColumn("margin_pct", _ratio_of_sums())
    return g.withColumn("margin_class", F.coalesce(margin_class(F.col("margin_pct")), F.lit("normal")))


def margin_by_destination_month(margins: DataFrame) -> DataFrame:
    """Per (dest, month): the per-SKU measures plus a row count of each margin class."""
    g = margins.groupBy("dest", "month").agg(
        F.count_distinct("invoice").alias("invoices"), F.count(F.lit(1)).alias("rows"), *_exact_sums(),
        *_class_counts())
    return g.select(
        "dest", "month", month_start_of_label("month").alias("month_start"), "invoices", "rows", "gross",
        "commission", "net", "cost_idr", "margin", _ratio_of_sums().alias("margin_pct"),
        "loss_rows", "normal_rows", "good_rows",
    )


def margin_by_month(margins: DataFrame, routed: DataFrame, ignore: Sequence[str] = ("ZERO_COST",)) -> DataFrame:
    """Per order month, and a TOTAL row: sums, class counts and margin share; the total row also
    carries the number of distinct exception orders (ZERO_COST excluded)."""
    aggs = [F.count(F.lit(1)).alias("rows"), *_exact_sums(), *_class_counts()]
    exc = (
        routed.filter(~F.col("accepted") & ~F.col("reason").isin(*ignore))
        .agg(F.count_distinct(F.struct("invoice", "sim_id")).alias("exceptions"))
    )
    # one pass over the margins for the months and the total, which a rollup of no rows lacks
    total = F.coalesce(F.col("_total"), F.lit(1)) == 1
    sums = exc.join(margins.rollup("month").agg(F.grouping("month").alias("_total"), *aggs), F.lit(True), "left")
    sums = sums.fillna(0, ["rows", "loss_rows", "normal_rows", "good_rows"])
    pct = F.when(total, F.coalesce(_ratio_of_sums(), F.lit(0.0))).otherwise(_ratio_of_sums())
    sums = sums.withColumn("margin_pct", pct).withColumn("month", F.when(total, F.lit("TOTAL")).otherwise(F.col("month")))
    cols = ["month", "rows", "gross", "commission", "net", "cost_idr", "margin", "margin_pct", "loss_rows",
            "normal_rows", "good_rows", "exceptions"]
    return sums.withColumn("exceptions", F.when(total, F.col("exceptions"))).select(*cols)


# ---------------------------------------------------------------- visited areas of matched orders

def area_breakdown_lines(area_mb: DataFrame) -> DataFrame:
    """One text value per (sim_id, package): 'area (share%)' entries by falling share, ties by area."""
    entry = F.struct(
        (-F.col("share")).alias("k"), F.col("area").alias("a"),
        F.format_string("%s (%.1f%%)", F.col("area"), F.col("share")).alias("t"),
    )
    g = area_mb.groupBy("sim_id", "package").agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    return g.select("sim_id", "package", F.array_join(F.transform("_e", lambda e: e["t"]), ", ").alias("breakdown"))


def area_shares(area_mb: DataFrame, rates: DataFrame) -> DataFrame:
    """Per (sim_id, package, area): MB, cost at the area's rate and share of the subscription's MB."""
    plan = Window.partitionBy("sim_id", "package")  # as many rows as areas visited
    known = area_mb.filter(F.col("sim_id").isNotNull() & F.col("package").isNotNull())
    j = known.withColumn("_tot", F.sum("usage_mb").over(plan)).join(rates.select("area", "cny_per_gb"), "area", "left")
    share = round_half_even(F.coalesce(F.try_divide(F.col("usage_mb") * 100.0, F.col("_tot")), F.lit(0.0)), 1)
    return j.select("sim_id", "package", "area", "usage_mb",
                    (F.col("usage_mb") / 1024.0 * F.col("cny_per_gb")).alias("cost_cny"), share.alias("share"))


def order_breakdown(accepted: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted orders with their subscription's area list; 'UNKNOWN' when it has none."""
    lines = lines.withColumnRenamed("sim_id", "_sim")
    j = accepted.select("invoice", "sim_id", digits_only("sim_id").alias("_sim"), "package").join(lines, ["_sim", "package"], "left")
    return j.select("invoice", "sim_id", F.coalesce(F.col("breakdown"), F.lit("UNKNOWN")).alias("breakdown"))


def sold_vs_visited(margins: DataFrame, area_mb: DataFrame, labels: DataFrame) -> DataFrame:
    """MB per (sold dest, visited country) with its share of the dest's MB, in percent (2 places)."""
    sold = margins.select(digits_only("sim_id").alias("sim_id"), "package", "dest").filter(F.col("package").isNotNull()).distinct()
    j = sold.join(area_mb.select("sim_id", "package", "area", "usage_mb"), ["sim_id", "package"]).join(
        labels.select("area", "country"), "area", "left")
    g = j.groupBy("dest", "country").agg(F.sum("usage_mb").alias("mb"))
    tot = g.groupBy("dest").agg(F.sum("mb").alias("_t"))
    out = g.join(tot, "dest")
    share = round_half_even(F.coalesce(F.try_divide(F.col("mb") * 100.0, F.col("_t")), F.lit(0.0)), 2)
    return out.select("dest", "country", "mb", share.alias("share"))
