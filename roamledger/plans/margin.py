"""The margin flow: orders -> sale prices -> matched real cost -> per-order margins -> summaries.

``MarginRun(ledger)`` builds every intermediate table lazily over one usage-side ledger, so each
named job composes exactly what it needs and Catalyst plans it as one query. The jobs below take
(spark, data_dir).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger import config
from roamledger.functions import digits_only
from roamledger.operators import clean, dimensions, reconcile
from roamledger.operators.assignment import assign_costs
from roamledger.operators.incremental import update_backlog
from roamledger.operators.sku_recovery import recover_skus
from roamledger.plans.ledger import Ledger
from roamledger.sources.sinks import write_bundle
from roamledger.sources.store import TableStore, materialised, new_run_dir
from roamledger.sources.tables import Tables


#: What orders need to know of a subscription.
FACT_COLUMNS = ["sim_id", "package", "start_ts", "end_ts", "usage_mb", "quota_mb", "cost_cny", "sku", "dest"]


class MarginRun:
    def __init__(self, ledger: Ledger, start=None, end=None, fx: float = config.FX_IDR_PER_CNY,
                 orders_before=None):
        self.led = ledger
        self.t = Tables(ledger.spark, ledger.data_dir)
        self.start, self.end, self.fx = start, end, fx
        self.orders_before = orders_before

    # ------------------------------------------------------------ cleaned feeds
    @cached_property
    def orders(self) -> DataFrame:
        return clean.clean_orders(self.t.order_export)

    @cached_property
    def legacy(self) -> DataFrame:
        return clean.clean_legacy_orders(self.t.legacy_order)

    @cached_property
    def shopee(self) -> DataFrame:
        return clean.clean_shopee_settlements(self.t.shopee_settlement)

    @cached_property
    def tokopedia(self) -> DataFrame:
        return clean.clean_tokopedia_settlements(self.t.tokopedia_settlement)

    @cached_property
    def review_sheet(self) -> DataFrame:
        return reconcile.clean_review_sheet(self.t.manual_price)

    # ------------------------------------------------------------ prices
    @cached_property
    def attached(self) -> DataFrame:
        # one row per order: stored, since pricing compares orders with totals of their invoices and with each other
        return materialised(reconcile.attach_revenue(self.orders, self.legacy, self.shopee, self.tokopedia))

    @cached_property
    def review_queue(self) -> DataFrame:
        return reconcile.review_queue(self.attached, self.review_sheet)

    @cached_property
    def priced(self) -> DataFrame:
        """Every order once, legacy ones included, at its sale price, reviewer prices applied."""
        p = reconcile.apply_overrides(reconcile.sale_prices(self.attached), self.review_sheet)
        p = reconcile.one_per_order(p)
        if self.orders_before is not None:
            p = p.filter(F.col("order_ts") < F.lit(str(self.orders_before)).cast("date").cast("timestamp_ntz"))
        return p

    # ------------------------------------------------------------ matching
    @cached_property
    def sku_catalog(self) -> DataFrame:
        return materialised(dimensions.sku_catalog(self.attached.select("sku"), self.t.sku_alias))

    @cached_property
    def facts(self) -> DataFrame:
        # one row per subscription: materialised once so matching, diagnostics and backlog reuse it
        skus = self.led.catalog.select("package", "sku", "dest")
        return materialised(self.led.plan_costs.join(skus, "package", "left").select(*FACT_COLUMNS))

    @cached_property
    def open_skus(self) -> DataFrame:
        cat = self.led.catalog.select("package", "sku")
        return self.led.open_subscriptions.join(cat, "package").select("sim_id", "sku")

    @cached_property
    def matchable(self) -> DataFrame:
        """Priced orders with the parts of their SKU by which they find their subscription."""
        return materialised(reconcile.order_sku_parts(self.priced, self.sku_catalog))

    @cached_property
    def matched(self) -> DataFrame:
        return reconcile.match_orders(self.matchable, self.facts)

    @cached_property
    def classified(self) -> DataFrame:
        # one row per order: materialised once so that margins, exceptions and summaries share the matching
        return materialised(reconcile.classify_matches(self.matched, self.open_skus))

    def backlog(self, stored: DataFrame | None) -> DataFrame:
        """The next state of the backlog of unmatched orders."""
        unmatched = self.classified.filter(F.col("match_type").isNull()).withColumn("reason", F.col("status"))
        return update_backlog(stored, unmatched, self.facts)

    @cached_property
    def routed(self) -> DataFrame:
        return reconcile.route_orders(self.classified)

    @cached_property
    def accepted(self) -> DataFrame:
        acc = self.routed.filter("accepted")
        if self.start is not None or self.end is not None:
            acc = clean.filter_period(acc, self.start, self.end)
        return acc

    @cached_property
    def exceptions(self) -> DataFrame:
        exc = self.routed.filter(~F.col("accepted"))
        if self.start is not None or self.end is not None:
            exc = clean.filter_period(exc, self.start, self.end)
        return exc

    # ------------------------------------------------------------ margins and areas
    @cached_property
    def margins(self) -> DataFrame:
        return reconcile.order_margins(self.accepted, reconcile.commission_rates(self.led.spark), self.fx)

    @cached_property
    def area_mb(self) -> DataFrame:
        """MB per (sim_id, package, area) of the matched subscriptions, usage dates inside the fact's dates."""
        keys = self.accepted.select(digits_only("sim_id").alias("sim_id"), "package").filter(F.col("package").isNotNull()).distinct()
        # only usage of matched subscriptions is summed, where the join has put it
        used = self.led.by_day.filter(F.col("area").isNotNull()).join(
            keys.hint("shuffle_hash"), ["sim_id", "package"], "left_semi")  # matched plans are few, so usage needn't be sorted
        return used.groupBy("sim_id", "package", "area").agg(
            F.sum(F.coalesce("usage_mb", F.lit(0.0)) + F.coalesce("outside_mb", F.lit(0.0))).alias("usage_mb"))

    @cached_property
    def area_shares(self) -> DataFrame:
        return reconcile.area_shares(self.area_mb, self.led.used_area_rates)

    @cached_property
    def breakdown(self) -> DataFrame:
        return reconcile.order_breakdown(self.accepted, reconcile.area_breakdown_lines(self.area_shares))

    def summaries(self) -> dict[str, Callable[[], DataFrame]]:
        """How each summary is built. It is built when called: only one of them needs usage by date and area."""
        return {
            "margin_by_sku": lambda: reconcile.margin_by_sku(self.margins),
            "margin_by_destination_month": lambda: reconcile.margin_by_destination_month(self.margins),
            "margin_by_month": lambda: reconcile.margin_by_month(self.margins, self.routed),
            "sold_vs_visited": lambda: reconcile.sold_vs_visited(self.margins, self.area_mb, self.led.used_area_labels),
            "alias_suggestions": lambda: reconcile.suggest_aliases(self.classified, self.facts, self.t.sku_alias),
        }


def _run(spark: SparkSession, data_dir: str, **kw) -> MarginRun:
    return MarginRun(Ledger(spark, data_dir), **kw)


def _run_with_areas(spark: SparkSession, data_dir: str) -> MarginRun:
    """A run for jobs that need ``area_mb``: costs start from the same attributed usage."""
    run = _run(spark, data_dir)
    run.led.by_area = run.led.daily
    return run


def order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed order per SIM from the order export."""
    return _run(spark, data_dir).orders


def sku_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely SKU of every exported order whose own is missing or unusable, from similar product names."""
    return recover_skus(Tables(spark, data_dir).order_export)


def legacy_order_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical orders, one row per (invoice, sim_id)."""
    return _run(spark, data_dir).legacy


def shopee_settlement_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopee payouts, one revenue per (invoice, sku), with the refund flag."""
    return _run(spark, data_dir).shopee


def tokopedia_settlement_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokopedia payouts, one positive revenue per (invoice, sku)."""
    return _run(spark, data_dir).tokopedia


def order_period_filter(spark: SparkSession, data_dir: str, start: str | None = "2025-09-01",
                        end: str | None = "2026-01-31") -> DataFrame:
    """Orders inside an inclusive order-date period (default September 2025 to 31 January 2026)."""
    return clean.filter_period(_run(spark, data_dir).orders, start, end).select("invoice", "sim_id", "order_ts")


def revenue_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and legacy rows with their settlement revenue."""
    return _run(spark, data_dir).attached.select(
        "source", "channel", "invoice", "sim_id", "sku", "order_ts", "price", "revenue", "refund")


def order_total_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders with Shopify invoice totals split into per-unit prices."""
    return reconcile.allocate_order_total(_run(spark, data_dir).orders).select("invoice", "sim_id", "price")


def review_queue_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review sheet with new Shopee orders needing a manual price, written as a new sheet version."""
    run = _run(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "review-queue"))
    return store.write("review_queue", run.review_queue)


def manual_price_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders after Shopify allocation with reviewer prices applied."""
    run = _run(spark, data_dir)
    return reconcile.apply_overrides(reconcile.allocate_order_total(run.orders), run.review_sheet).select(
        "invoice", "sim_id", "price", "is_manual")


def order_subscription_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced order with the expired subscription fact that bears its cost, if any."""
    return _run(spark, data_dir).matched.select(
        "invoice", "sim_id", "sku", "package", "start_ts", "cost_cny", "usage_mb", "quota_mb", "match_type")


def order_cost_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the one subscription whose cost it alone bears, for margins that count no cost twice."""
    run = _run(spark, data_dir)
    return assign_costs(run.matchable, run.facts)


def match_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match type of matched orders; ACTIVE or NO_ORDER_DATA for the rest."""
    return _run(spark, data_dir).classified.select("invoice", "sim_id", "status")


def match_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failed order: SIM presence, sample packages and near-miss SKU differences."""
    run = _run(spark, data_dir)
    return reconcile.match_diagnostics(run.classified, run.facts, run.led.open_subscriptions)


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination alias proposals from failed matches."""
    return _run(spark, data_dir).summaries()["alias_suggestions"]()


def order_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders and exceptions with their reasons."""
    return _run(spark, data_dir).routed.select("invoice", "sim_id", "accepted", "reason")


def order_area_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted order, its subscription's visited areas and shares as one text value."""
    return _run_with_areas(spark, data_dir).breakdown


def order_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted order: cost, commission, net revenue, margin and class."""
    return _run(spark, data_dir).margins.select(
        "invoice", "sim_id", "channel", "sku", "dest", "month", "product_type", "price", "cost_idr",
        "commission", "net", "margin", "margin_pct", "margin_class", "usage_ratio")


def margin_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).summaries()["margin_by_sku"]()


def margin_by_destination_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).summaries()["margin_by_destination_month"]()


def margin_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).summaries()["margin_by_month"]()


def sold_vs_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_with_areas(spark, data_dir).summaries()["sold_vs_visited"]()


BACKLOG_CUTOFF = "2026-01-01"


def backlog_after_runs(spark: SparkSession, data_dir: str, cutoffs=(BACKLOG_CUTOFF, None)) -> DataFrame:
    """Run the backlog update once per cutoff (orders before it; None = all orders) into one store.

    Each run appends its unseen ACTIVE and NO_ORDER_DATA orders and resolves entries that now have an
    exact-SKU costed fact, publishing a new version of the stored backlog.
    """
    led = Ledger(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "backlog"))
    every = MarginRun(led)  # facts and revenue are the same for every run
    for cutoff in cutoffs:
        run = MarginRun(led, orders_before=cutoff)
        run.facts, run.attached, run.sku_catalog = every.facts, every.attached, every.sku_catalog
        store.write("backlog", run.backlog(store.read("backlog")))
    return store.read("backlog")


def backlog_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored backlog after a run over orders before the cutoff, then a run over all orders."""
    return backlog_after_runs(spark, data_dir)


def margin_run(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole margin run: per-order margins, exceptions, backlog and summaries written as one bundle.

    The table ``backlog`` of the store (default: a new one) is brought up to date on the way. Returns one row per
    written table (name, folder, rows).
    """
    run = _run_with_areas(spark, data_dir)
    run.area_mb = materialised(run.area_mb)  # two of the tables need it
    stamp = "run"
    out = new_run_dir(spark, "margin-run")
    store = TableStore(spark, store_dir or new_run_dir(spark, "backlog"))
    tables = {
        "order_margins": run.margins,
        "order_area_breakdown": run.breakdown,
        "exceptions": run.exceptions.select("invoice", "sim_id", "channel", "sku", "price", "reason"),
        "backlog": store.write("backlog", run.backlog(store.read("backlog"))),
        "review_queue": run.review_queue,
        **{name: build() for name, build in run.summaries().items()},
    }
    return write_bundle(spark, tables, out, stamp)
