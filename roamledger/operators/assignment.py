"""Gives each subscription's cost to one order only.

``match_orders`` lets every order take the best subscription of its SIM, so orders of the same SIM can share one cost.
Here the orders of a SIM are assigned to its subscriptions all at once. Spark finds the possible pairs and settles SIMs
with a single order; only SIMs with several go to the assignment algorithm, each on its own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamledger.functions import digits_only
from roamledger.operators.model import join_null_safe
from roamledger.operators.reconcile import MATCH_LABELS, ORDER_KEY

MICROS_PER_DAY = 86400000000


def least_cost(costs: list[list[int]]) -> list[int]:
    """The column of each row so that no column is used twice and the sum of costs is least.

    There are at least as many columns as rows. Rows are added one by one, each along the cheapest path of changes to
    the assignment so far (the Hungarian method with potentials). Costs are whole numbers of any size.
    """
    width = len(costs[0]) if costs else 0
    row_price, column_price, owner = [0] * len(costs), [0] * (width + 1), [-1] * (width + 1)
    for new in range(len(costs)):
        owner[width], at = new, width  # the extra column stands for the row that has none yet
        slack, via, seen = [None] * width, [width] * width, [False] * (width + 1)
        while owner[at] >= 0:
            seen[at], row = True, owner[at]
            for c in range(width):
                if not seen[c]:
                    gap = costs[row][c] - row_price[row] - column_price[c]
                    if slack[c] is None or gap < slack[c]:
                        slack[c], via[c] = gap, at
            following = min((c for c in range(width) if not seen[c]), key=lambda c: slack[c])
            step = slack[following]
            for c in range(width + 1):
                if seen[c]:
                    row_price[owner[c]] += step
                    column_price[c] -= step
                elif c < width and slack[c] is not None:
                    slack[c] -= step
            at = following
        while at != width:
            owner[at], at = owner[via[at]], via[at]
    found = [0] * len(costs)
    for c in range(width):
        if owner[c] >= 0:
            found[owner[c]] = c
    return found


def assign(pairs: pd.DataFrame) -> list[tuple[int, int]]:
    """(order, start) pairs for one SIM. ``pairs``: ``order`` and ``start`` (numbered in the order in which ties go to
    the first), ``rank`` from 1, ``after`` (whether the plan starts at or after the order) and ``days`` between them.

    By importance: most pairs of rank 1, then of rank 2 and 3, most starts after the order, fewest days in all. Then
    the first order gets the earliest start that it can, then the next.
    """
    orders, starts = sorted(set(pairs.order)), sorted(set(pairs.start))
    n, m = len(orders), len(starts)
    most = n * (int(pairs.days.max()) + 1) + 1
    tie = (m + 1) ** n
    weight = [tie * most * (n + 1) ** k for k in range(4)]  # of a later start and of each rank, all above the days
    # every order has a column of its own for getting nothing, which comes after the last start
    later = [m * (m + 1) ** (n - 1 - i) for i in range(n)]
    never = tie * most * (n + 1) ** 5
    costs = [[never] * m + [later[i] if i == j else never for j in range(n)] for i in range(n)]
    row, column = {o: i for i, o in enumerate(orders)}, {s: j for j, s in enumerate(starts)}
    for p in pairs.itertuples():
        i, j = row[p.order], column[p.start]
        costs[i][j] = tie * int(p.days) + j * (m + 1) ** (n - 1 - i) - weight[4 - p.rank] - (weight[0] if p.after else 0)
    return [(orders[i], starts[c]) for i, c in enumerate(least_cost(costs)) if c < m]


def assign_costs(orders: DataFrame, facts: DataFrame, labels: dict = MATCH_LABELS) -> DataFrame:
    """Each order with the start, cost and match type of the one subscription whose cost it bears, null if none.

    No two orders share a subscription, and plans of a SIM that start together are one, with the best rank that any of
    them has. Ranks are those of ``match_orders``: exact SKU, alias SKU, same destination. ``assign`` tells which
    assignment is best. An order without a date has no start after it and 0 days, and comes last. Ids are compared by
    their digits; one without digits matches nothing.
    """
    sim = digits_only("sim_id")
    f = facts.filter(F.col("sim_id") != "").select(F.col("sim_id").alias("_sim"), "start_ts", "cost_cny", F.col("sku").alias("_sku"), F.col("dest").alias("_dest"))
    o = orders.select(*ORDER_KEY, sim.alias("_sim"), "sku", "order_dest", "alias_sku", "order_ts")
    rank = F.when(F.col("_sku") == F.col("sku"), 1).when(F.col("_sku") == F.col("alias_sku"), 2).when(F.col("_dest") == F.col("order_dest"), 3)
    apart = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("start_ts"))
    pairs = o.join(f, "_sim").withColumn("rank", rank).filter("rank is not null").groupBy("_sim", *ORDER_KEY, "order_ts", "start_ts").agg(
        F.min("rank").alias("rank"), F.max("cost_cny").alias("cost_cny")).withColumns({
            "after": F.coalesce(F.col("start_ts") >= F.col("order_ts"), F.lit(False)),
            "days": F.coalesce(F.abs(F.floor(apart / F.lit(float(MICROS_PER_DAY)))), F.lit(0))})
    order_at = [F.col("order_ts").asc_nulls_last(), F.col("invoice").asc_nulls_last(), F.col("sim_id")]
    by_sim = Window.partitionBy("_sim")  # a SIM has few orders and plans
    pairs = pairs.withColumn("order", F.dense_rank().over(by_sim.orderBy(*order_at))).withColumn(
        "start", F.dense_rank().over(by_sim.orderBy("start_ts"))).withColumn("orders", F.max("order").over(by_sim))
    alone = pairs.filter("orders = 1").groupBy("_sim", "order").agg(
        F.min(F.struct("rank", ~F.col("after"), "days", "start")).alias("best")).select("_sim", "order", "best.start")

    def several(group: pd.DataFrame) -> pd.DataFrame:
        found = assign(group)
        return pd.DataFrame({"_sim": group["_sim"].iloc[0], "order": [a for a, _ in found], "start": [b for _, b in found]})

    contested = pairs.filter("orders > 1").select("_sim", "order", "start", "rank", "after", "days").groupBy("_sim").applyInPandas(
        several, "_sim string, order int, start int")
    label = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    taken = pairs.join(alone.union(contested), ["_sim", "order", "start"]).select(
        *ORDER_KEY, "start_ts", "cost_cny", F.try_element_at(label, F.col("rank")).alias("match_type"))
    return join_null_safe(orders.select(*ORDER_KEY), taken, ORDER_KEY)
