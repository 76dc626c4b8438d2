"""Feeds, package and area dimensions, facts and usage summaries on hand-worked rows. All rows are made up."""

import datetime as dt

import pytest

from roamledger.operators import clean, dimensions, usage

TS, DAY = dt.datetime, dt.date


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_subscriptions_are_typed_and_repeats_dropped(spark):
    s, e = "2025-07-01 00:00:00", "2025-07-07 23:59:59"
    raw = spark.createDataFrame(
        [("'8962-1", "P", "Expired", s, e, "f2", 1), ("89621", "P", "Expired", s, e, "f1", 5), ("89621", "P ", "Expired", s, e, "f1", 6),
         ("89621", "P", None, s, "07/07/2025 10:00", "f1", 7), ("89621", None, "Expired", s, e, "f1", 8), ("89621", "P", "Expired", None, e, "f1", 9)],
        "sim_id string, package string, status string, start_ts string, end_ts string, source_file string, row_no long")
    got = {(r.package, r.status): (r.sim_id, r.span_days, r.source_file) for r in clean.clean_subscriptions(raw).collect()}
    assert got == {("P", "Expired"): ("89621", 7, "f1"), ("P ", "Expired"): ("89621", 7, "f1"), ("P", None): ("89621", None, "f1")}


def test_the_first_file_row_of_a_legacy_order_or_payout_counts(spark):
    legacy = spark.createDataFrame([("'1 ", "s", "gk-a-7-1gb", "2025-01-02", "f", 2), ("1", "s", " gk-b-7-1gb", "02/01/2025", "f", 1), (None, "s", None, None, "f", 3)],
                                   "invoice string, sim_id string, sku string, order_date string, source_file string, row_no long")
    assert rows(clean.clean_legacy_orders(legacy), "sku") == [(None, "s", None, None), ("1", "s", "GK-B-7-1GB", None)]
    payout = "invoice string, status string, sku string, revenue string, source_file string, row_no long"
    shopee = spark.createDataFrame([("1", "Selesai", "gm-a-7-1gb", "118.750", "f", 1), ("1", "Selesai", "GK-A-7-1GB", "9", "f", 2),
                                    ("2", " Permintaan Disetujui", "WG-JPN-7-1GB", "-", "f", 3)], payout)
    assert rows(clean.clean_shopee_settlements(shopee), "invoice") == [("1", "GK-A-7-1GB", 118750.0, False), ("2", "GK-JPNPLUS-7-1GB", 0.0, True)]
    tokopedia = spark.createDataFrame([("1", "GK-SEA4-7-1GB", "0", "f", 1), ("1", "GK-SEA5-7-1GB", "70", "f", 2), ("1", "GK-SEA6-7-1GB", "80", "f", 3), ("2", "K", "-5", "f", 4)],
                                      "invoice string, sku string, revenue string, source_file string, row_no long")
    assert rows(clean.clean_tokopedia_settlements(tokopedia)) == [("1", "GK-SEA5-7-1GB", 70.0)]


@pytest.fixture(scope="module")
def catalog(spark):
    destinations = spark.createDataFrame(
        [("NRL", 0, ["NORTHLAND"], "Northland", "EAST", "ASIA"), ("NRLPLUS", 1, ["NORTHLAND PLUS"], "Northland Plus", "EAST", "ASIA"),
         ("NRLMAX", 2, ["NORTHLAND"], "Northland Max", "EAST", "ASIA"), ("EUR", 3, ["EUROPA"], "Europa", "WEST", "EUROPE")],
        "dest string, position int, patterns array<string>, grp string, region string, region_group string")
    names = ["Northland 7 Days Unlimited 1.5GB/Day", "Northland Plus 10 Days 3GB", "Northland DATA MAX 5 Days Unlimited 800MB/DAY",
             "europa 9 DAYS Pure Unlimited", " mars base 3 Days ", "Moon 5 Days 300MB", "MARS BASE 9 days", None]
    return dimensions.package_catalog(spark.createDataFrame([(n,) for n in names + names[:2]], "package string"), destinations)


def test_packages_are_read_from_their_names(catalog):
    got = {r.package: tuple(r)[1:] for r in catalog.collect()}
    assert got == {
        "Northland 7 Days Unlimited 1.5GB/Day": (7, "15", "daily", "daily", "NRL", "GK-NRL-7-15", "Northland", "EAST", "ASIA"),
        "Northland Plus 10 Days 3GB": (10, "3GB", "fixed", "fixed", "NRLPLUS", "GK-NRLPLUS-10-3GB", "Northland Plus", "EAST", "ASIA"),
        "Northland DATA MAX 5 Days Unlimited 800MB/DAY": (5, "800", "daily", "daily", "NRLMAX", "GK-NRLMAX-5-800", "Northland", "EAST", "ASIA"),
        "europa 9 DAYS Pure Unlimited": (None, "UNL", "unlimited", "unlimited", "EUR", "GK-EUR-None-UNL", "Europa", "WEST", "EUROPE"),
        " mars base 3 Days ": (3, "UNK", "fixed", "UNK", "UNK", "GK-UNK-3-UNK", "Mars Base", "OTHER", "OTHER"),
        "Moon 5 Days 300MB": (5, "300", "fixed", "UNK", "UNK", "GK-UNK-5-300", "Moon", "OTHER", "OTHER"),
        "MARS BASE 9 days": (None, "UNK", "fixed", "UNK", "UNK", "GK-UNK-None-UNK", "Mars Base", "OTHER", "OTHER")}


def test_unmapped_packages_are_counted_by_row(spark, catalog):
    sold = spark.createDataFrame([(" mars base 3 Days ",), (" mars base 3 Days ",), ("MARS BASE 9 days",), ("Moon 5 Days 300MB",), ("Northland Plus 10 Days 3GB",), (None,)],
                                 "package string")
    assert rows(dimensions.unmapped_report(sold, catalog), "label") == [("MARS BASE", 1), ("Moon", 1), ("mars base", 2)]


def test_areas_get_the_rate_and_name_of_their_country(spark):
    mcc = spark.createDataFrame([("901", "Northland"), ("902", "Eastmarch")], "mcc string, country string")
    rates = spark.createDataFrame([("Northland", 4.0), ("Zero", 0.0), ("Far", 10.0), ("Other", 8.0)], "country string, cny_per_gb double")
    labels = ["901 Northland", "90111 Northland Mobile", "90111", "99911", "902 Eastmarch", "Zero", "Far", None, "Far"]
    areas = spark.createDataFrame([(a,) for a in labels], "area string")
    assert {r.area: (r.code, r.country, r.cny_per_gb) for r in dimensions.area_rates(areas, mcc, rates).collect()} == {
        "901 Northland": ("901", "Northland", 4.0), "90111 Northland Mobile": ("90111", "90111 Northland Mobile", 6.0), "90111": ("90111", "90111", 6.0),
        "99911": ("99911", "99911", 6.0), "902 Eastmarch": ("902", "Eastmarch", 6.0), "Zero": (None, "Zero", 6.0), "Far": (None, "Far", 10.0)}
    assert {r.area: (r.country, r.prefix) for r in dimensions.area_labels(areas, mcc).collect()} == {
        "901 Northland": ("Northland", "901"), "90111 Northland Mobile": ("Northland Mobile", "90111"), "90111": ("Northland", "901"), "99911": ("99911", "999"),
        "902 Eastmarch": ("Eastmarch", "902"), "Zero": ("Zero", ""), "Far": ("Far", "")}


def test_skus_are_split_into_parts_with_one_alias(spark):
    skus = spark.createDataFrame([(s,) for s in ["GK-NRL-7-10GB", "GK-X-3-500", "GK-X-3-UNL", "GK-X-3-1-2", "BUNDLE", None]], "sku string")
    aliases = spark.createDataFrame([("NRL", "NRLPLUS"), ("NRLPLUS", "Z")], "dest string, alias_dest string")
    got = {r.sku: tuple(r)[1:] for r in dimensions.sku_catalog(skus, aliases).collect()}
    assert got.pop("BUNDLE")[:4] == (None,) * 4
    assert got == {"GK-NRL-7-10GB": ("GK", "NRL", "7", "10GB", "fixed", 10.0, "GK-NRLPLUS-7-10GB"), "GK-X-3-500": ("GK", "X", "3", "500", "daily", 0.5, None),
                   "GK-X-3-UNL": ("GK", "X", "3", "UNL", "unlimited", 10.0, None), "GK-X-3-1-2": ("GK", "X", "3", "1-2", "daily", None, None)}


@pytest.fixture(scope="module")
def ledger(spark):
    """Three subscriptions and their attributed usage: a fixed plan, a daily one and an unused one."""
    start, end = TS(2025, 7, 1), TS(2025, 7, 8)
    intervals = spark.createDataFrame([("1", "F", start, end, 8, 3000), ("2", "D", start, end, 8, 100), ("2", "U", TS(2025, 8, 1), None, None, 0)],
                                      "sim_id string, package string, start_ts timestamp_ntz, end_ts timestamp_ntz, span_days int, quota_mb long")
    used = [("1", "F", 3000, "x", 1, 1024.0), ("1", "F", 3000, "y", 1, 512.0), ("1", "F", 3000, None, 2, 2048.0), ("2", "D", 100, "x", 3, 250.0)]
    daily = spark.createDataFrame([(s, p, start, end, q, a, DAY(2025, 7, d), "2025-Jul", mb) for s, p, q, a, d, mb in used],
                                  "sim_id string, package string, start_ts timestamp_ntz, end_ts timestamp_ntz, quota_mb long, area string, usage_date date, month string, usage_mb double")
    packages = spark.createDataFrame([("F", "fixed", "N"), ("D", "daily", "N"), ("U", "unlimited", "N")], "package string, fact_type string, grp string")
    return intervals, daily, packages


def test_facts_sum_usage_and_cap_the_ratio_by_plan_type(ledger):
    got = {r.package: (r.usage_mb, r.active_days, r.areas, r.ratio, r.month) for r in usage.subscription_facts(*ledger).collect()}
    assert got == {"F": (3584.0, 2, ["x", "y"], 1.0, "2025-Jul"), "D": (250.0, 1, ["x"], 2.0, "2025-Jul"), "U": (0.0, 0, [], 0.0, "2025-Aug")}


def test_costs_follow_the_rate_of_each_area(spark, ledger):
    rates = spark.createDataFrame([("x", 10.0), ("y", 4.0)], "area string, cny_per_gb double")
    fallback = spark.createDataFrame([(6.0,)], "median_rate double")
    got = {(r.sim_id, r.start_ts.month): (r.cost_cny, r.cost_idr) for r in usage.subscription_cost(ledger[0], ledger[1], rates, fallback).collect()}
    assert got == {("1", 7): (24.0, 63600.0), ("2", 7): (2.4414, 6469.73), ("2", 8): (0.0, 0.0)}


def test_area_usage_and_reach(ledger):
    areas = usage.area_usage(ledger[1], ledger[2])
    assert rows(areas, "sim_id", "area") == [("1", "F", "N", 3000, "x", "2025-Jul", 1024.0), ("1", "F", "N", 3000, "y", "2025-Jul", 512.0),
                                             ("2", "D", "N", 100, "x", "2025-Jul", 250.0)]
    assert rows(usage.sim_area(areas.union(areas)), "sim_id", "area") == [("1", "x", 2048.0), ("1", "y", 1024.0), ("2", "x", 500.0)]
    reach = [("N", "x", 2, 2, 1.0), ("N", "y", 1, 2, 0.5)]
    assert rows(usage.area_reach(areas.union(areas)), "area") == reach and rows(usage.area_reach_approx(areas), "area") == reach


def test_utilisation_summaries(spark):
    facts = spark.createDataFrame([("fixed", "N", "1", 0.9, "2025-Aug"), ("fixed", "N", "1", 0.5, "2025-Aug"), ("fixed", "N", "2", 1.0, "2025-Aug"),
                                   ("daily", "N", "3", 0.6, "2025-Sep"), ("daily", "N", "3", 0.7, "2025-Sep")],
                                  "fact_type string, grp string, sim_id string, ratio double, month string")
    close = lambda row: tuple(round(v, 9) if isinstance(v, float) else v for v in row)
    assert [close(r) for r in rows(usage.utilisation_summary(facts), "fact_type")] == [
        ("daily", "N", 1, 0.65, 0.6, 0.65, 0.7, 1, 0, 2), ("fixed", "N", 2, 0.8, 0.5, 0.9, 1.0, 2, 0, 3)]
    assert [close(r) for r in rows(usage.monthly_utilisation(facts), "month")] == [
        ("2025-Aug", DAY(2025, 8, 1), "fixed", 2, 0.8, 0.5, 0.9, 1.0), ("2025-Sep", DAY(2025, 9, 1), "daily", 1, 0.65, 0.6, 0.65, 0.7)]
    assert [close(r) for r in rows(usage.base_factor(facts), "fact_type")] == [("daily", 1, 0.65), ("fixed", 2, 0.8)]
