"""The lowest prices that keep every pricing rule at once.

The stepwise price book applies its rules one after the other, and a later rule can undo an earlier one. But every rule
sets a floor that refers to plans of fewer days, of a smaller size, of a simpler type or of the base destination. Taken
in that order, each price is the largest of its floors, and all the prices that these refer to are final already.
Destinations don't touch each other, except a premium one and its base, so Spark prices each such family on its own.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger import config
from roamledger.operators.pricing import COST_OF, KINDS, PRICE_COLS

#: How far a plan's price may lie above that of the next shorter one.
GROWTH_CAPS = {"daily": 0.15, "unlimited": 0.12}
#: Plan types in the order in which their prices are found.
TYPES = ["daily", "fixed", "unlimited"]


def ending(price: np.ndarray) -> np.ndarray:
    """Prices end in 9000 within their band of 10000."""
    return price - price % config.PRICE_STEP + config.PRICE_ENDING


def _same_day_floors(plan, day: dict, step: float, large_gb: float, large_steps: np.ndarray) -> list[np.ndarray]:
    """Floors from the plans of the same destination and days. ``day``: type -> [(size, quota, prices)] by size."""
    daily, fixed = day["daily"], day["fixed"]
    floors = []
    if plan.plan_type == "daily" and daily:
        gb, _, below = daily[-1]
        gap = step / 2 * (plan.gb - gb) / 0.5 * (1 + 0.15 * math.log(max(plan.days, 1)))
        floors += [below + np.minimum(gap, 0.4 * below), below + step]
    elif plan.plan_type == "fixed":
        if fixed:
            gb, _, below = fixed[-1]
            floors.append(below + max(step, step / 2 * (plan.gb - gb)))
            if gb >= large_gb:
                floors.append(below + large_steps * (plan.gb - gb) / 10)
        if daily:
            fitting = [d for d in daily if d[0] <= plan.gb / max(plan.days, 1) + 0.01] or daily[:1]
            equal = [d for d in daily if round(10 * d[0] * plan.days) == round(10 * plan.gb)]
            floors += [d[2] + step for d in fitting[-1:] + equal]
    elif plan.plan_type == "unlimited":
        floors += [1.3 * prices for _, quota, prices in daily if quota == "3"]
    return floors


def _price_family(plans: pd.DataFrame, step: float, large_gb: float, large_steps: np.ndarray, growth: float,
                  caps: Mapping[str, float]) -> pd.DataFrame:
    """Prices of all plans of a destination and its premium twin."""
    plans = plans.assign(order=plans.plan_type.map(TYPES.index), premium=plans.dest.str.endswith("MAX"))
    found: dict[tuple, np.ndarray] = {}  # (destination, quota, days) -> prices
    before: dict[tuple, tuple] = {}  # (destination, quota) -> days and prices of the next shorter plan
    days: dict[tuple, dict] = {}
    rows = []
    for plan in plans.sort_values(["premium", "dest", "days", "order", "gb", "quota"]).itertuples():
        own = np.array([getattr(plan, c) for c in PRICE_COLS])
        costs = np.array([getattr(plan, COST_OF[c]) for c in PRICE_COLS])
        day = days.setdefault((plan.dest, plan.days), {t: [] for t in TYPES})
        floors = [costs / config.MARGIN_FLOOR_RATIO, *_same_day_floors(plan, day, step, large_gb, large_steps)]
        ceiling = None
        if (plan.dest, plan.quota) in before:
            shorter, price = before[plan.dest, plan.quota]
            capped = plan.plan_type in caps
            floors.append(price * (1 + growth * (plan.days - shorter) * capped))
            if plan.plan_type == "unlimited":
                floors.append(price + step)
            if capped:
                ceiling = ending(price * (1 + caps[plan.plan_type]))
        if plan.premium:
            base = plan.dest[:-3] + "PLUS"
            twin, base_daily = found.get((base, plan.quota, plan.days)), days.get((base, plan.days), {}).get("daily")
            if twin is not None:
                floors.append(config.PREMIUM_MARKUP * twin)
            elif plan.plan_type == "daily" and base_daily:
                floors.append(config.PREMIUM_MARKUP * config.PREMIUM_EXCLUSIVE_MARKUP * base_daily[-1][2])
        price = np.max([own, *map(ending, floors)], axis=0)
        found[plan.dest, plan.quota, plan.days] = price
        before[plan.dest, plan.quota] = plan.days, price
        day[plan.plan_type].append((plan.gb, plan.quota, price))
        over = [] if ceiling is None else [k for k, p, top in zip(KINDS, price, ceiling) if p > top]
        rows.append((plan.sku, *price, over))
    return pd.DataFrame(rows, columns=["sku", *PRICE_COLS, "over_cap"])


def consistent_prices(plans: DataFrame, step: float = config.PRICE_STEP, large_gb: float = 20.0, growth: float = 0.015,
                      large_steps: Mapping[str, float] | None = None, caps: Mapping[str, float] = GROWTH_CAPS) -> DataFrame:
    """(``sku``, prices, ``over_cap``) for each plan of a ``price_table`` whose prices are list prices.

    Each kind of price stands alone. None can be lowered without breaking a rule. Floors can force a daily or
    unlimited plan above what growth by days allows; ``over_cap`` names the kinds of price where they do.
    """
    large_steps = large_steps or {"price_flat": 25000.0, "price_sim": 50000.0, "price_esim": 50000.0}
    steps = np.array([large_steps[c] for c in PRICE_COLS])
    # every daily token names a size: those that aren't standard tiers are in GB
    gb = F.when(F.col("plan_type") != "daily", F.col("size_gb")).otherwise(
        F.when(F.col("known_tier"), F.col("tier_gb")).otherwise(F.coalesce(F.col("quota").try_cast("double"), F.lit(0.0))))
    table = plans.select("sku", "dest", "days", "quota", "plan_type", gb.alias("gb"), *COST_OF.values(), *PRICE_COLS,
                         F.regexp_replace("dest", "MAX$", "PLUS").alias("family"))
    prices = ", ".join(f"{c} double" for c in PRICE_COLS)
    return table.groupBy("family").applyInPandas(lambda p: _price_family(p, step, large_gb, steps, growth, caps),
                                                 f"sku string, {prices}, over_cap array<string>")
