"""Which subscription bears an order's cost, on hand-worked rows. All orders are made up."""

import datetime as dt
import itertools
import random

import pandas as pd
import pytest

from roamledger.operators import assignment, dimensions, incremental, reconcile, usage

TS = dt.datetime
FACT = ("sim_id string, package string, start_ts timestamp_ntz, end_ts timestamp_ntz, sku string, dest string, cost_cny double, "
        "usage_mb double, quota_mb long")
ORDER = "source string, invoice string, sim_id string, sku string, order_dest string, alias_sku string, order_ts timestamp_ntz"


def fact(sim, day, sku="GK-A-7-1GB", cost=1.0):
    return sim, f"plan {sku}", TS(2025, 8, day), TS(2025, 8, day + 6), sku, sku.split("-")[1], cost, 5.0, 1024


def order(invoice, sim, day=1, sku="GK-A-7-1GB", alias=None, source="order"):
    return source, invoice, sim, sku, sku.split("-")[1], alias, None if day is None else TS(2025, 8, day)


def test_orders_without_an_invoice_match_like_others(spark):
    facts = spark.createDataFrame([fact("891", 3), fact("892", 3, "GK-B-7-1GB")], FACT)
    orders = spark.createDataFrame([order(None, "891"), order("1", "891"), order(None, "892"), order(None, "893"), order(None, "894")], ORDER)
    matched = reconcile.match_orders(orders, facts)
    assert {(r.invoice, r.sim_id): r.match_type for r in matched.collect()} == {
        (None, "891"): "SKU_MATCH", ("1", "891"): "SKU_MATCH", (None, "892"): None, (None, "893"): None, (None, "894"): None}
    opens = spark.createDataFrame([("893", "GK-A-7-1GB"), ("894", "GK-B-7-1GB")], "sim_id string, sku string")
    status = {(r.invoice, r.sim_id): r.status for r in reconcile.classify_matches(matched, opens).collect()}
    assert status == {(None, "891"): "SKU_MATCH", ("1", "891"): "SKU_MATCH", (None, "892"): "NO_ORDER_DATA", (None, "893"): "ACTIVE",
                      (None, "894"): "NO_ORDER_DATA"}


def test_an_order_of_both_feeds_is_one_order(spark):
    rows = [("order", "1", "891", 5.0), ("legacy", "1", "891", 6.0), ("legacy", "2", "891", 7.0), ("order", None, "892", 8.0), ("legacy", None, "892", 9.0)]
    got = reconcile.one_per_order(spark.createDataFrame(rows, "source string, invoice string, sim_id string, price double"))
    assert sorted(r.price for r in got.collect()) == [5.0, 7.0, 8.0]


def test_an_order_id_without_digits_is_never_resolved(spark):
    columns = "channel string, invoice string, sim_id string, sku string, product_name string, product_type string, order_ts timestamp_ntz, price double, reason string"
    unmatched = spark.createDataFrame([(None, "1", "N/A", "GK-A-7-1GB", None, None, None, 5.0, "ACTIVE"), (None, "2", "89-1", "GK-A-7-1GB", None, None, None, 5.0, "ACTIVE")], columns)
    facts = spark.createDataFrame([fact("", 3), fact("891", 3)], FACT)
    assert {r.invoice: r.resolved for r in incremental.update_backlog(None, unmatched, facts).collect()} == {"1": False, "2": True}


def test_costs_are_revalued_in_decimals(spark):
    facts = spark.createDataFrame([(460.3031, None), (1.0, 2650.005), (0.0, 7.0), (None, 7.0)], "cost_cny double, cost_idr double")
    assert [r.cost_idr for r in incremental.revalue(facts).collect()] == [1219803.22, 2650.005, 7.0, 7.0]


@pytest.fixture
def destinations(spark):
    """Two destinations share the label Asia 5 but not the region group."""
    rows = [("A", 1, ["ASIA ONE", "ASIA ONE", "Asia"], "Asia 5", "r1", "ASIA"), ("B", 2, ["FIVE"], "ASIA 5", "r2", "GLOBAL"), ("C", 3, [], "Other", "r3", "OTHER"),
            ("D", 4, ["D"], "Delta", "r4", "ASIA")]
    return spark.createDataFrame(rows, "dest string, position int, patterns array<string>, grp string, region string, region_group string")


def test_patterns_carry_their_own_region_group_and_that_of_their_label(destinations):
    got = [tuple(r) for r in dimensions.pattern_lookup(destinations).orderBy("position", "pattern").collect()]
    assert dimensions.pattern_lookup(destinations).columns == ["dest", "pattern", "grp", "region", "region_group", "position", "grp_region_group"]
    assert got == [("A", "ASIA ONE", "Asia 5", "r1", "ASIA", 1, "GLOBAL"), ("A", "Asia", "Asia 5", "r1", "ASIA", 1, "GLOBAL"),
                   ("B", "FIVE", "ASIA 5", "r2", "GLOBAL", 2, "GLOBAL"), ("D", "D", "Delta", "r4", "ASIA", 4, "ASIA")]


def test_a_group_belongs_to_the_region_group_of_any_of_its_destinations(spark, destinations):
    reach = spark.createDataFrame([("asia 5", "x", 3, 0.5), ("Delta", "x", 1, 0.1), ("Other", "x", 2, 0.2), ("Unknown", "x", 4, 0.4), ("Delta", "y", 0, 0.0)],
                                  "grp string, area string, sims long, share double")
    groups = lambda region_group: sorted(r.grp for r in usage.reach_by_region(reach, destinations, region_group).collect())
    assert [groups(g) for g in ("ASIA", "GLOBAL", "OTHER")] == [["Delta", "asia 5"], ["asia 5"], ["Other", "Unknown"]]


def test_a_very_long_day_count_is_no_day_count(spark):
    names = spark.createDataFrame([("A 99999999999 Days 1GB",), ("A 7 Days 1GB",)], "package string")
    assert [r.d for r in names.select(dimensions.package_days(names.package).alias("d")).collect()] == [None, 7]


def best_assignment(pairs):
    """All assignments of one SIM's orders compared one by one."""
    orders, starts = sorted({p[0] for p in pairs}), sorted({p[1] for p in pairs})
    known = {(o, s): rest for o, s, *rest in pairs}
    best = None
    for choice in itertools.product([*starts, None], repeat=len(orders)):
        taken = [s for s in choice if s is not None]
        chosen = [(o, s) for o, s in zip(orders, choice) if s is not None]
        if len(set(taken)) == len(taken) and all(c in known for c in chosen):
            rows = [known[c] for c in chosen]
            score = ([-sum(r[0] == k for r in rows) for k in (1, 2, 3)], -sum(r[1] for r in rows), sum(r[2] for r in rows),
                     [(s is None, s or 0) for s in choice])
            best = min(best or (score, chosen), (score, chosen))
    return best[1]


def test_each_assignment_is_the_best_of_all():
    rng = random.Random(5)
    for _ in range(400):
        n, m = rng.randrange(1, 5), rng.randrange(1, 5)
        pairs = [(o, s, rng.randrange(1, 4), rng.random() < 0.5, rng.randrange(rng.choice([2, 40]))) for o in range(n) for s in range(m) if rng.random() < 0.8]
        if pairs:
            assert assignment.assign(pd.DataFrame(pairs, columns=["order", "start", "rank", "after", "days"])) == best_assignment(pairs)


def test_no_cost_is_given_to_two_orders(spark):
    b = "GK-B-7-1GB"
    facts = spark.createDataFrame([fact("891", 3, cost=3.0), fact("891", 9, cost=9.0), fact("891", 9, b, 9.0), fact("892", 5), fact("892", 7), fact("", 5)], FACT)
    orders = spark.createDataFrame([order("1", "891", 2), order(None, "891", 4), order("3", "891", 1, b), order("4", "892", 6), order("5", "N/A"), order("6", "892", None), order("7", None)], ORDER)
    got = {r.invoice: (r.start_ts and r.start_ts.day, r.cost_cny, r.match_type) for r in assignment.assign_costs(orders, facts).collect()}
    # two plans that start on the 9th are one, so the three orders of the first SIM share two
    assert got == {"1": (3, 3.0, "SKU_MATCH"), None: (9, 9.0, "SKU_MATCH"), "3": (None, None, None), "4": (7, 1.0, "SKU_MATCH"),
                   "5": (None, None, None), "6": (5, 1.0, "SKU_MATCH"), "7": (None, None, None)}
