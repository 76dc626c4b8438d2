"""Order cleaning, prices, match failures, routing and margin summaries on hand-worked rows. All orders are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roamledger.operators import clean, incremental, quarantine, reconcile

TS = dt.datetime
RAW_ORDER = ("channel string, status string, invoice string, order_ts string, product_type string, sku string, product_name string, "
             "price string, sim_id string, source_file string, row_no long")


def raw_order(row_no, sim="8962001", status="DONE", ts="2025-08-01 10:00:00", sku="GK-A-7-1GB", invoice="#GS1", price="100", channel="Shopify Store "):
    return channel, status, invoice, ts, "eSIM", sku, "made up", price, sim, "f", row_no


@pytest.fixture
def orders(spark):
    return lambda *rows: spark.createDataFrame(list(rows), RAW_ORDER)


def test_a_done_order_wins_then_the_latest_then_the_first_row(orders):
    raw = orders(raw_order(1, status="SHIPPED", ts="2025-09-01 10:00:00"), raw_order(2, sku="tu-gk-a-7-1gb ", invoice="'#GS1"),
                 raw_order(3, ts="2025-08-02 10:00:00", sku="gm-gk-B-7-1GB", price="abc"), raw_order(4, ts="2025-08-02 10:00:00", sku="GK-C-7-1GB"),
                 raw_order(5, sim="1234"), raw_order(6, sim="8962002", sku="XX-A"), raw_order(7, sim=None), raw_order(8, sim="8962003", ts="01/08/2025"))
    got = {r.sim_id: r for r in clean.clean_orders(raw).collect()}
    assert set(got) == {"8962001", "8962003"}
    best = got["8962001"]
    assert (best.sku_original, best.sku, best.product_type, best.price, best.month, best.shop_rows) == (
        "GM-GK-B-7-1GB", "GK-B-7-1GB", "Simcard", 0.0, "2025-Aug", 8)
    assert (got["8962003"].order_ts, got["8962003"].month) == (None, None)


def test_the_period_ends_at_midnight_of_its_last_day(spark):
    df = spark.createDataFrame([(1, TS(2025, 9, 1)), (2, TS(2025, 9, 30)), (3, TS(2025, 9, 30, 0, 0, 1)), (4, None)], "n int, order_ts timestamp_ntz")
    ids = lambda **bounds: [r.n for r in clean.filter_period(df, **bounds).orderBy("n").collect()]
    assert ids(start="2025-09-01", end="2025-09-30") == [1, 2]
    assert ids(start="2025-09-02") == [2, 3]
    assert ids() == [1, 2, 3, 4]


def test_dropped_rows_and_kept_rows_are_all_rows(spark, orders):
    raw = orders(raw_order(1), raw_order(2), raw_order(3, sim="1234"), raw_order(4, sim=None), raw_order(5, sim="8962002"),
                 # the chosen order of this SIM has a foreign SKU: neither row is kept
                 raw_order(6, sim="8962003", sku="XX-A"), raw_order(7, sim="8962003", ts="2025-07-01 10:00:00"))
    feed = quarantine.FEEDS["order_export"]
    dropped = quarantine.dropped_rows(raw, feed)
    assert {r.row_no: r.reason for r in dropped.collect()} == {2: "REPEAT", 3: "INVALID", 4: "INVALID", 6: "INVALID", 7: "REPEAT"}
    assert dropped.columns == [*raw.columns, "reason"]
    kept = raw.join(dropped.select("row_no"), "row_no", "left_anti").select(raw.columns)
    assert quarantine.dropped_rows(kept, feed).count() == 0
    usage = spark.createDataFrame([("1", "a", "5", "2025-07-01 10:00:00", "f", 1), ("1", "a", "9", "2025-07-01 10:00:00", "g", 1), ("1", "a", "9", "2025-07-01 10:00:00", "f", 2),
                                   ("1", "a", "-9", "2025-07-01 10:00:00", "f", 3), (None, None, "0", "2025-07-01 10:00:00", None, 4)],
                                  "sim_id string, area string, usage_kb string, ts string, source_file string, row_no long")
    got = {(r.source_file, r.row_no): r.reason for r in quarantine.dropped_rows(usage, quarantine.FEEDS["usage_raw"]).collect()}
    assert got == {("f", 1): "REPEAT", ("g", 1): "REPEAT", ("f", 3): "INVALID"}


ORDER = ("channel string, invoice string, sim_id string, sku string, order_ts timestamp_ntz, month string, product_type string, "
         "product_name string, price double, shop_rows long")


def test_revenue_comes_from_the_channels_own_settlement(spark):
    o = lambda channel, invoice: (channel, invoice, "s", "K", None, None, None, None, 7.0, None)
    orders = spark.createDataFrame([o("Shopee Store", "1"), o("Shopee Store", "2"), o("TikTok Tokopedia", "1"), o("Shopify", "1")], ORDER)
    legacy = spark.createDataFrame([("1", "s", "K", dt.date(2025, 1, 2)), ("3", "s", "K", None), ("4", "s", "K", None)],
                                   "invoice string, sim_id string, sku string, order_date date")
    shopee = spark.createDataFrame([("1", "K", 10.0, True), ("3", "K", 0.0, False)], "invoice string, sku string, revenue double, refund boolean")
    tokopedia = spark.createDataFrame([("1", "K", 20.0), ("3", "K", 30.0)], "invoice string, sku string, revenue double")
    got = {(r.channel, r.invoice): (r.revenue, r.refund) for r in reconcile.attach_revenue(orders, legacy, shopee, tokopedia).collect()}
    assert got == {("Shopee Store", "1"): (10.0, True), ("Shopee Store", "2"): (0.0, False), ("TikTok Tokopedia", "1"): (20.0, True),
                   ("Shopify", "1"): (None, True), ("Legacy", "1"): (10.0, True), ("Legacy", "3"): (30.0, False), ("Legacy", "4"): (0.0, False)}


def test_orders_without_revenue_wait_for_a_reviewer(spark):
    attached = spark.createDataFrame([("Shopee", "1", "s", 0.0, True), ("Shopee", "2", "s", None, False), ("Shopee", "3", "s", 5.0, False),
                                      ("Shopee", "4", "s", 0.0, False), ("Shopify", "5", "s", None, False)],
                                     "channel string, invoice string, sim_id string, revenue double, refund boolean")
    queue = spark.createDataFrame([("4", "s", 9.0), ("9", None, None)], "invoice string, sim_id string, final_price double")
    got = {r.invoice: (r.reason, r.final_price) for r in reconcile.review_queue(attached, queue).collect()}
    assert got == {"1": ("REFUND", None), "2": ("NO_REVENUE", None), "4": (None, 9.0), "9": (None, None)}


def test_reviewed_prices_replace_others_and_rows_never_multiply(spark):
    orders = spark.createDataFrame([("1", "a", 5.0), ("1", "b", 5.0), ("2", "a", 5.0), (None, "a", 5.0)], "invoice string, sim_id string, price double")
    queue = spark.createDataFrame([("1", "x", 7.0, "f", 2), ("1", "a", 0.0, "f", 3), ("1", "a", 8.0, "f", 4), ("1", "y", None, "f", 1), ("2", "a", None, "f", 5)],
                                  "invoice string, sim_id string, final_price double, source_file string, row_no long")
    got = {(r.invoice, r.sim_id): (r.price, r.is_manual) for r in reconcile.apply_overrides(orders, queue).collect()}
    assert got == {("1", "a"): (0.0, True), ("1", "b"): (7.0, True), ("2", "a"): (5.0, False), (None, "a"): (5.0, False)}


@pytest.fixture
def failed(spark):
    """Unmatched orders, one with dashes in its SIM id, and the facts of their SIMs."""
    orders = spark.createDataFrame([("1", "8962-1", "GK-A-7-1GB", "A", "NO_ORDER_DATA"), ("2", "89622", "GK-A-7-1GB", "A", "ACTIVE"),
                                    ("3", "89623", "BUNDLE", None, "NO_ORDER_DATA"), ("4", "89621", "GK-Z-7-1GB", "Z", "SKU_MATCH"), ("5", "N/A", "GK-A-7-1GB", "A", "NO_ORDER_DATA")],
                                   "invoice string, sim_id string, sku string, order_dest string, status string")
    facts = spark.createDataFrame([("89621", "p1", "GK-B-7-2GB", "B"), ("89621", "p2", "GK-B-7-1GB", "B"), ("89622", "p3", "GK-C-7-1GB", "C"),
                                   ("89623", "p4", "GK-A-7-1GB", "A"), ("", "p5", "GK-D-7-1GB", "D")], "sim_id string, package string, sku string, dest string")
    return orders, facts


def test_diagnostics_name_each_part_that_differs(spark, failed):
    opens = spark.createDataFrame([("89622",), ("",), (None,)], "sim_id string")
    got = {r.invoice: r for r in reconcile.match_diagnostics(*failed, opens).collect()}
    assert set(got) == {"1", "2", "3", "5"}
    first = got["1"]
    assert (first.sim_in_facts, first.sim_in_open, first.packages, first.fact_skus) == (True, False, ["p1", "p2"], ["GK-B-7-1GB", "GK-B-7-2GB"])
    assert [(c.sku, [tuple(d) for d in c.differences]) for c in first.candidates] == [
        ("GK-B-7-1GB", [("dest", "A", "B")]), ("GK-B-7-2GB", [("dest", "A", "B"), ("quota", "1GB", "2GB")])]
    assert (got["2"].sim_in_open, got["2"].reason) == (True, "ACTIVE")
    assert [tuple(d) for d in got["3"].candidates[0].differences] == [("dest", None, "A"), ("days", None, "7"), ("quota", None, "1GB")]
    assert (got["5"].sim_in_facts, got["5"].sim_in_open, got["5"].packages, got["5"].candidates) == (False, False, [], [])


def test_aliases_are_proposed_where_sims_were_sold_elsewhere(spark, failed):
    aliases = spark.createDataFrame([("X", "Y")], "dest string, alias_dest string")
    got = {tuple(r) for r in reconcile.suggest_aliases(*failed, aliases).select("order_dest", "stored_dest", "sims", "aliased", "proposed").collect()}
    assert got == {("A", "B", 1, False, True), ("A", "C", 1, False, False)}
    known = spark.createDataFrame([("A", "C")], "dest string, alias_dest string")
    got = {tuple(r) for r in reconcile.suggest_aliases(*failed, known).select("stored_dest", "aliased", "proposed").collect()}
    assert got == {("B", False, False), ("C", True, False)}


def test_orders_are_accepted_or_listed_once_for_each_reason(spark):
    rows = [("ok", 5.0, False, 1.0, "SKU_MATCH"), ("refund", 0.0, True, None, "ACTIVE"), ("zero", 0.0, False, 1.0, "SKU_MATCH"),
            ("free", 5.0, False, 0.0, "SKU_MATCH"), ("lost", 5.0, False, None, "NO_ORDER_DATA")]
    got = reconcile.route_orders(spark.createDataFrame(rows, "invoice string, price double, is_manual boolean, cost_cny double, status string"))
    assert {(r.invoice, r.accepted, r.reason) for r in got.collect()} == {
        ("ok", True, None), ("refund", False, "FULL_REFUND"), ("refund", False, "ACTIVE"), ("zero", False, "HARGA_0_SETELAH_MERGE"),
        ("free", False, "ZERO_COST"), ("lost", False, "NO_ORDER_DATA")}


def test_visited_areas_of_orders_by_share(spark):
    mb = spark.createDataFrame([("89621", "p", "a", 1024.0), ("89621", "p", "b", 3072.0), ("89621", "p", "c", 1024.0), ("89622", "q", "a", 0.0)],
                               "sim_id string, package string, area string, usage_mb double")
    rates = spark.createDataFrame([("a", 2.0), ("b", 0.5)], "area string, cny_per_gb double")
    shares = reconcile.area_shares(mb, rates)
    assert {(r.package, r.area): (r.cost_cny, r.share) for r in shares.collect()} == {
        ("p", "a"): (2.0, 20.0), ("p", "b"): (1.5, 60.0), ("p", "c"): (None, 20.0), ("q", "a"): (0.0, 0.0)}
    accepted = spark.createDataFrame([("1", "8962-1", "p"), ("2", "89623", "p")], "invoice string, sim_id string, package string")
    got = {r.invoice: r.breakdown for r in reconcile.order_breakdown(accepted, reconcile.area_breakdown_lines(shares)).collect()}
    assert got == {"1": "b (60.0%), a (20.0%), c (20.0%)", "2": "UNKNOWN"}
    labels = spark.createDataFrame([("a", "X"), ("c", "X"), ("b", "Y")], "area string, country string")
    sold = accepted.withColumn("dest", F.lit("D"))
    assert {tuple(r) for r in reconcile.sold_vs_visited(sold, mb, labels).collect()} == {("D", "X", 2048.0, 40.0), ("D", "Y", 3072.0, 60.0)}


def test_margin_summaries_take_ratios_of_sums(spark):
    rows = [("1", "K", "A", "2025-Aug", 100.0, 10.0, 90.0, 45.0, 45.0, "good"), ("1", "K", "A", "2025-Aug", 10.0, 0.0, 10.0, 20.0, -10.0, "loss"),
            ("2", "L", "A", "2025-Sep", 10.0, 0.0, 0.0, 0.0, 0.0, "normal")]
    m = spark.createDataFrame(rows, "invoice string, sku string, dest string, month string, price double, commission double, net double, "
                                    "cost_idr double, margin double, margin_class string")
    by_sku = {r.sku: (r.invoices, r.rows, r.gross, r.margin, r.margin_pct, r.margin_class) for r in reconcile.margin_by_sku(m).collect()}
    assert by_sku == {"K": (1, 2, 110.0, 35.0, 0.35, "good"), "L": (1, 1, 10.0, 0.0, None, "normal")}
    by_dest = {r.month: (r.month_start, r.margin_pct, r.loss_rows, r.normal_rows, r.good_rows) for r in reconcile.margin_by_destination_month(m).collect()}
    assert by_dest == {"2025-Aug": (dt.date(2025, 8, 1), 0.35, 1, 0, 1), "2025-Sep": (dt.date(2025, 9, 1), None, 0, 1, 0)}


def test_idr_costs_are_revalued_only_where_they_are_off(spark):
    facts = spark.createDataFrame([(1, 1.0, 2650.0), (2, 1.0, None), (3, 2.0, 1.0), (4, 0.0, 7.0), (5, None, 7.0), (6, 1.00001, 2650.03)], "n int, cost_cny double, cost_idr double")
    assert {r.n: r.cost_idr for r in incremental.revalue(facts).collect()} == {1: 2650.0, 2: 2650.0, 3: 5300.0, 4: 7.0, 5: 7.0, 6: 2650.03}


def test_backlog_entries_are_resolved_by_a_cost_for_their_sku(spark):
    order = lambda invoice, sim, sku, reason: ("c", invoice, sim, sku, "n", "eSIM", None, 5.0, reason)
    schema = "channel string, invoice string, sim_id string, sku string, product_name string, product_type string, order_ts timestamp_ntz, price double, reason string"
    lost = spark.createDataFrame([order("1", "8962-1", "K", "ACTIVE"), order("2", "89622", "K", "NO_ORDER_DATA"), order("3", "89623", "K", "ZERO_COST")], schema)
    facts = lambda *rows: spark.createDataFrame(list(rows), "sim_id string, sku string, cost_cny double")
    first = incremental.update_backlog(None, lost, facts(("89621", "L", 1.0), ("89621", "K", None)))
    assert {r.invoice: r.resolved for r in first.collect()} == {"1": False, "2": False}
    later = spark.createDataFrame([order("1", "8962-1", "OTHER", "ACTIVE"), order("4", "89624", "K", "ACTIVE")], schema)
    second = incremental.update_backlog(first, later, facts(("89621", "K", 0.0), ("89621", "K", 2.0)))
    assert {r.invoice: (r.sku, r.resolved) for r in second.collect()} == {"1": ("K", True), "2": ("K", False), "4": ("K", False)}
