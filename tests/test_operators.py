"""Operators on small rows built here, including odd rows (nulls, repeats, ties), checked against
worked examples and brute-force versions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from roamledger.operators import clean, dimensions, incremental, reconcile, reports, usage

TS = dt.datetime


def test_usage_dedup_keeps_largest_and_null_keys_equal(spark):
    raw = spark.createDataFrame(
        [("'8962-1", "901 A", "1,024", "2025-07-01 10:00:00", "f2", 1),
         ("89621", "901 A", "2048", "2025-07-01 10:00:00", "f1", 1),
         ("89621", None, "10", "2025-07-01 10:00:00", "f1", 2),
         ("89621", None, "20", "2025-07-01 10:00:00", "f3", 1),
         ("89621", "901 A", "-5", "2025-07-01 11:00:00", "f1", 3),
         ("89621", "901 A", "N/A", "2025-07-01 12:00:00", "f1", 4),
         ("89621", "901 A", "0", "01/07/2025 10:00", "f1", 5)],
        "sim_id string, area string, usage_kb string, ts string, source_file string, row_no long")
    out = {(r.area, r.usage_mb, r.source_file) for r in clean.dedup_usage(clean.clean_usage(raw)).collect()}
    assert out == {("901 A", 2.0, "f1"), (None, 20 / 1024, "f3")}


def test_status_split_is_exact_after_lower_casing(spark):
    subs = spark.createDataFrame([("EXPIRED",), (" Expired",), (None,), ("Active",)], "status string")
    got = [r.is_expired for r in clean.split_by_status(subs).collect()]
    assert got == [True, False, False, False]


def test_entitlement_example(spark):
    df = spark.createDataFrame(
        [("Northland 7 Days Unlimited 1.5GB/Days", 7), ("Europa 30 10 Days 3GB", 10),
         ("Global Roam 30 Days Pure Unlimited", 30), ("X 5 Days 500MB/DAY", 0), (None, None)],
        "package string, span_days int")
    got = [r.q for r in df.select(dimensions.entitlement_mb(F.col("package"), F.col("span_days")).alias("q")).collect()]
    assert got == [10752, 3072, 307200, 0, 0]


def test_attribution_matches_brute_force(spark):
    rnd = random.Random(7)
    base = TS(2025, 7, 1)
    intervals, readings = [], []
    for s in range(6):
        sim = f"8962{s}"
        start = base
        for _ in range(4):
            start = start + dt.timedelta(days=rnd.randint(0, 12), hours=rnd.randint(0, 23))
            end = start + dt.timedelta(days=rnd.randint(-1, 20))
            intervals.append((sim, f"P{len(intervals)}", start, end))
        for _ in range(60):
            ts = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 80))
            readings.append((sim, "901 A", ts, ts.date(), float(rnd.randint(0, 9))))
    # a reading exactly on an interval's bounds
    readings.append((intervals[0][0], "901 A", intervals[0][2], intervals[0][2].date(), 1.0))
    iv = spark.createDataFrame(intervals, "sim_id string, package string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    us = spark.createDataFrame(readings, "sim_id string, area string, ts timestamp_ntz, usage_date date, usage_mb double")
    got = sorted((r.sim_id, r.package, r.ts) for r in usage.attribute_usage(us, iv, bucket_days=3).collect())
    want = sorted((u[0], i[1], u[2]) for u in readings for i in intervals
                  if u[0] == i[0] and i[2] <= u[2] <= i[3])
    assert got == want


def test_trim_cuts_overlaps_a_day_before_next_start(spark):
    rows = [("1", "A", TS(2025, 7, 1), TS(2025, 7, 10), 10), ("1", "B", TS(2025, 7, 8), TS(2025, 7, 20), 13),
            ("1", "C", TS(2025, 7, 25), None, None)]
    df = spark.createDataFrame(rows, "sim_id string, package string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
                                     "span_days int")
    got = {r.package: r.end_ts for r in usage.trim_overlaps(df).collect()}
    assert got == {"A": TS(2025, 7, 7), "B": TS(2025, 7, 20), "C": None}


def test_shopify_total_split_per_unit(spark):
    orders = spark.createDataFrame(
        [("Shopify Store", "#GS1", "GK-A-7-1GB", "s1", 300000.0, 3),
         ("Shopify Store", "#GS1", "GK-A-7-1GB", "s2", 300000.0, 3),
         ("Shopee Store", "X", "GK-A-7-1GB", "s3", 5.0, None)],
        "channel string, invoice string, sku string, sim_id string, price double, shop_rows long")
    got = {r.sim_id: r.price for r in reconcile.allocate_order_total(orders).collect()}
    assert got == {"s1": 100000.0, "s2": 100000.0, "s3": 5.0}


def test_match_prefers_rank_then_after_order_then_distance(spark):
    orders = spark.createDataFrame(
        [("order", "i1", "8962001", "GK-A-7-1GB", "A", "GK-AP-7-1GB", TS(2025, 8, 10)),
         ("order", "i2", "8962002", "GK-A-7-1GB", "A", "GK-AP-7-1GB", TS(2025, 8, 10)),
         ("order", "i3", "8962003", "GK-A-7-1GB", "A", None, TS(2025, 8, 10)),
         ("order", "i4", "8962004", "GK-A-7-1GB", "A", None, None)],
        "source string, invoice string, sim_id string, sku string, order_dest string, alias_sku string, "
        "order_ts timestamp_ntz")
    facts = spark.createDataFrame(
        [("8962001", "GK-A-7-1GB", "A", "p1", TS(2025, 8, 1), 1.0), ("8962001", "GK-A-7-1GB", "A", "p2", TS(2025, 8, 12), 2.0),
         ("8962001", "GK-AP-7-1GB", "AP", "p3", TS(2025, 8, 10), 3.0),
         ("8962002", "GK-AP-7-1GB", "AP", "p4", TS(2025, 8, 9), 4.0), ("8962002", "GK-A-3-1GB", "A", "p5", TS(2025, 8, 10), 5.0),
         ("8962004", "GK-A-30-UNL", "A", "p6", TS(2025, 9, 1), 6.0), ("8962004", "GK-A-5-UNL", "A", "p7", TS(2025, 8, 1), 7.0)],
        "sim_id string, sku string, dest string, package string, start_ts timestamp_ntz, cost_cny double")
    facts = facts.withColumn("end_ts", F.col("start_ts")).withColumn("usage_mb", F.lit(1.0)).withColumn(
        "quota_mb", F.lit(1024))
    got = {r.invoice: (r.package, r.match_type) for r in reconcile.match_orders(orders, facts).collect()}
    assert got == {"i1": ("p2", "SKU_MATCH"), "i2": ("p4", "SKU_FALLBACK"), "i3": (None, None),
                   "i4": ("p7", "COUNTRY_MATCH")}


def test_unmatched_order_is_active_with_open_plan(spark):
    matched = spark.createDataFrame(
        [("order", "i1", "8962001", "GK-A-7-1GB", "GK-AP-7-1GB", None), ("order", "i2", "8962002", "GK-A-7-1GB", None, None)],
        "source string, invoice string, sim_id string, sku string, alias_sku string, match_type string")
    open_skus = spark.createDataFrame([("8962001", "GK-AP-7-1GB"), ("8962002", "GK-B-7-1GB")], "sim_id string, sku string")
    got = {r.invoice: r.status for r in reconcile.classify_matches(matched, open_skus).collect()}
    assert got == {"i1": "ACTIVE", "i2": "NO_ORDER_DATA"}


def test_margin_example(spark):
    acc = spark.createDataFrame(
        [("i", "s", "Shopee Store", "Simcard", "GK-NRL-7-1GB", "2025-Aug", 100000.0, 20.0, 10.0, 20)],
        "invoice string, sim_id string, channel string, product_type string, sku string, month string, "
        "price double, cost_cny double, usage_mb double, quota_mb long")
    for c in ("package", "start_ts", "end_ts", "order_ts"):
        acc = acc.withColumn(c, F.lit(None).cast("timestamp_ntz" if c != "package" else "string"))
    r = reconcile.order_margins(acc, reconcile.commission_rates(spark)).collect()[0]
    assert (r.net, r.margin, r.margin_pct, r.margin_class, r.dest) == (91000.0, 38000.0, 0.4176, "good", "NRL")
    assert r.usage_ratio == 0.5


def test_churn_example(spark):
    seg = spark.createDataFrame([("s", 15.0, TS(2026, 3, 3, 12), 10000.0)],
                                "sim_id string, usage_pct double, end_ts timestamp_ntz, cost_idr double")
    r = reports.churn_flags(seg, "2026-03-01").collect()[0]
    assert (r.days_left, r.flags, r.waste) == (2, "EXPIRING_SOON, UNDERUTILIZED", 8500.0)


def test_repair_upsert_example_and_rerun(spark):
    cols = "sim_id string, start_ts timestamp_ntz, package string, usage_mb double, quota_mb long, ratio double, " \
           "cost_cny double, cost_idr double"
    stored = spark.createDataFrame([("a", TS(2025, 7, 1), "P", 0.0, 10, 0.0, 0.0, 0.0),
                                    ("b", TS(2025, 7, 1), "P", 5.0, 10, 0.5, 1.0, 2650.0)], cols)
    batch = spark.createDataFrame([("a", TS(2025, 7, 1), "P", 9.0, 10, 0.9, 2.0, 5300.0),
                                   ("b", TS(2025, 7, 1), "P", 9.0, 10, 0.9, 2.0, 5300.0),
                                   ("c", TS(2025, 7, 2), "Q", 1.0, 10, 0.1, 0.5, 1325.0)], cols)
    once = incremental.repair_upsert(stored, batch)
    got = {r.sim_id: r.usage_mb for r in once.collect()}
    assert got == {"a": 9.0, "b": 5.0, "c": 1.0}
    twice = incremental.repair_upsert(once, batch)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_append_new_is_idempotent(spark):
    t = spark.createDataFrame([("1", None, 1.0)], "sim_id string, area string, v double")
    b = spark.createDataFrame([("1", None, 2.0), ("2", "x", 3.0)], "sim_id string, area string, v double")
    once = incremental.append_new(t, b, ["sim_id", "area"])
    assert sorted(map(tuple, once.collect())) == [("1", None, 1.0), ("2", "x", 3.0)]
    assert once.count() == incremental.append_new(once, b, ["sim_id", "area"]).count()
