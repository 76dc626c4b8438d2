"""The lowest consistent prices: no rule of the price book moves them, and none can be lower."""

import math
import random

import pytest
from roamledger.operators.consistent_prices import consistent_prices

TIERS = {"500": 0.5, "1": 1.0, "15": 1.5, "3": 3.0, "5": 5.0}
SCHEMA = ("sku string, dest string, days int, quota string, plan_type string, size_gb double, tier_gb double, known_tier boolean, "
          "cost_cny double, cost_flat double, cost_sim double, cost_esim double, price_flat double, price_sim double, price_esim double")


@pytest.fixture(scope="module")
def grid(spark):
    """Plans with list prices in no order at all, so that every rule has work to do."""
    rng, rows = random.Random(8), []
    for dest in ("ZPLUS", "ZMAX", "OTHER"):
        for days in (1, 2, 3, 6, 10):
            for quota in [*TIERS, "1GB", "5GB", "15GB", "20GB", "30GB", "UNL"] + ["10"] * (dest == "ZMAX"):
                kind = "unlimited" if quota == "UNL" else "fixed" if quota.endswith("GB") else "daily"
                costs = [float(rng.randrange(5000, 120000)) for _ in range(3)]
                prices = [rng.randrange(2, 20) * 10000 + 9000.0 for _ in range(3)]
                rows.append((f"GK-{dest}-{days}-{quota}", dest, days, quota, kind, float(quota[:-2]) if kind == "fixed" else 0.0,
                             TIERS.get(quota, 0.0), quota in TIERS, 1.0, *costs, *prices))
    return spark.createDataFrame(rows, SCHEMA)


def floor_of(plan, price):
    """The largest floor of one plan's flat price, given all others, straight from the rules."""
    r = lambda x: x - x % 10000 + 9000
    gb = lambda q: {**TIERS, "10": 10.0}.get(q) or float(q[:-2])
    dest, days, quota, kind = plan.dest, plan.days, plan.quota, plan.plan_type
    same_day = {q: p for (t, d, q), p in price.items() if (t, d) == (dest, days) and q != quota}
    daily = sorted((gb(q), p) for q, p in same_day.items() if q != "UNL" and not q.endswith("GB"))
    fixed = sorted((gb(q), p) for q, p in same_day.items() if q.endswith("GB"))
    shorter = sorted((d, p) for (t, d, q), p in price.items() if (t, q) == (dest, quota) and d < days)[-1:]
    floors = [plan.price_flat, r(plan.cost_flat / 0.75)]
    for d, p in shorter:
        floors.append(r(p * (1 + 0.015 * (days - d))) if kind != "fixed" else p)
        floors.append(r(p + 10000) if kind == "unlimited" else p)
    if kind == "daily":
        for g, p in [x for x in daily if x[0] < gb(quota)][-1:]:
            floors += [r(p + min(5000 * (gb(quota) - g) / 0.5 * (1 + 0.15 * math.log(days)), 0.4 * p)), r(p + 10000)]
    if kind == "fixed":
        g = gb(quota)
        for h, p in [x for x in fixed if x[0] < g][-1:]:
            floors += [r(p + max(10000, 5000 * (g - h)))] + [r(p + 25000 * (g - h) / 10)] * (h >= 20)
        floors.append(r(([p for t, p in daily if t <= g / days + 0.01] or [daily[0][1]])[-1] + 10000))
        floors += [r(p + 10000) for t, p in daily if round(10 * t * days) == round(10 * g)]
    if kind == "unlimited":
        floors.append(r(1.3 * same_day["3"]))
    if dest.endswith("MAX"):
        twin = price.get(("ZPLUS", days, quota))
        floors.append(r(1.35 * twin if twin else 1.35 * 1.5 * price["ZPLUS", days, "5"]))
    return max(floors)


def test_prices_are_the_least_that_keep_all_rules(grid):
    plans = grid.collect()
    price = {(p.dest, p.days, p.quota): p.price_flat for p in plans}
    while True:  # raise whatever breaks a rule until nothing does
        raised = {(p.dest, p.days, p.quota): floor_of(p, price) for p in plans}
        if raised == price:
            break
        price = raised
    got = {r.sku: r for r in consistent_prices(grid).collect()}
    assert {p.sku: got[p.sku].price_flat for p in plans} == {p.sku: price[p.dest, p.days, p.quota] for p in plans}
    for p in plans:
        shorter = sorted((q.days, price[q.dest, q.days, q.quota]) for q in plans if (q.dest, q.quota) == (p.dest, p.quota) and q.days < p.days)
        cap = {"daily": 0.15, "unlimited": 0.12}.get(p.plan_type)
        top = shorter[-1][1] * (1 + cap) if shorter and cap else math.inf
        assert ("flat" in got[p.sku].over_cap) == (price[p.dest, p.days, p.quota] > (top - top % 10000 + 9000 if cap and shorter else top))
