"""Usage attribution to subscription intervals, facts, costs and usage summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamledger import config
from roamledger.functions import month_label, month_start_of_label, round_half_even

INTERVAL_KEY = ["sim_id", "package", "start_ts"]


def trim_overlaps(expired_subs: DataFrame) -> DataFrame:
    """Cut each SIM's intervals so that one ends a day before the next starts, when they overlap.

    Per SIM, ordered by start, end (nulls last) and package: if ``end >= next start`` the end becomes
    ``next start - 1 day``. The result may end before it starts (such rows match no usage). Keeps the
    untrimmed ``span_days``. The window is per SIM over subscriptions only (a SIM holds at most one
    plan per day or so), never over usage. Rows without a SIM id count as one SIM but may be any number,
    so they are ordered by day, and the last of each day looks up the first start after it.
    """
    blank = F.coalesce(F.col("sim_id"), F.lit("")) == ""
    day = F.when(blank, F.to_date("start_ts"))
    w = Window.partitionBy("sim_id", "_day").orderBy(
        F.col("start_ts").asc(), F.col("end_ts").asc_nulls_last(), F.col("package").asc_nulls_last()
    )
    days = expired_subs.filter(blank).groupBy(
        F.col("sim_id").alias("_sim"), F.to_date("start_ts").alias("_start_day")).agg(F.min("start_ts").alias("_first"))
    later = days.withColumn("_later", F.lead("_first").over(Window.partitionBy("_sim").orderBy("_start_day"))).drop("_first")
    rows = expired_subs.withColumn("_day", day).withColumn("_next", F.lead("start_ts").over(w))
    # one row for each calendar day and kind of blank id: a bounded table
    rows = rows.join(F.broadcast(later), blank & F.col("sim_id").eqNullSafe(F.col("_sim"))
                     & F.col("_day").eqNullSafe(F.col("_start_day")), "left")
    nxt = F.coalesce("_next", "_later")
    end = F.when(F.col("end_ts") >= nxt, nxt - F.expr("INTERVAL 1 DAY")).otherwise(F.col("end_ts"))
    return rows.withColumn("end_ts", end).drop("_day", "_next", "_sim", "_start_day", "_later")


def one_per_key(intervals: DataFrame) -> DataFrame:
    """One trimmed interval per (sim_id, package, start_ts): that with the latest end, which holds the usage."""
    rest = [c for c in intervals.columns if c not in INTERVAL_KEY]
    last = F.max(F.struct("end_ts", *[c for c in rest if c != "end_ts"])).alias("_last")
    return intervals.groupBy(*INTERVAL_KEY).agg(last).select(
        *[F.col(c) if c in INTERVAL_KEY else F.col(f"_last.{c}").alias(c) for c in intervals.columns])


def _bucket(date_col, bucket_days: int):
    return F.floor(F.unix_date(date_col) / F.lit(bucket_days)).cast("long")


def readings_by_sim(readings: DataFrame, bucket_days: int = 7) -> DataFrame:
    """One reading per (sim_id, ts, area), nulls equal: the largest amount, laid out as ``attribute_usage`` joins them.

    Readings are dealt out by SIM and time bucket before repeats are dropped, so that one shuffle serves both steps and
    no task sorts or collects its part of the raw rows first.
    """
    placed = readings.select("sim_id", "area", "ts", "usage_date", "usage_mb").withColumn(
        "_bucket", _bucket(F.col("usage_date"), bucket_days)).repartition("sim_id", "_bucket")
    best = placed.groupBy("sim_id", "area", "ts", "usage_date", "_bucket").agg(F.min(-F.col("usage_mb")).alias("_neg"))
    return best.select("sim_id", "area", "ts", "usage_date", "_bucket", (-F.col("_neg") + F.lit(0.0)).alias("usage_mb"))


def attribute_usage(usage: DataFrame, intervals: DataFrame, bucket_days: int = 7, by_date: bool = False,
                    carry: Sequence[str] = ()) -> DataFrame:
    """Interval join: each reading goes to every interval of its SIM with ``start <= ts <= end``.

    The equi-key is (sim_id, time bucket) rather than sim_id alone: each interval is replicated to
    the few ``bucket_days``-wide buckets it overlaps and each reading falls in exactly one bucket, so
    a pair is produced once. This spreads a heavy SIM's readings over many join partitions instead
    of one (AQE's skew-join split then handles any bucket that is still large). Readings outside
    every interval are dropped; intervals with a missing end, or ending before they start, match
    nothing. With ``by_date`` the reading's date is compared with the interval's start and end dates
    instead of the reading's time (the grain the order area breakdown uses). ``carry`` names further
    columns of the readings to keep. Readings from ``readings_by_sim`` (with the same ``bucket_days``) aren't shuffled again.
    """
    if by_date:
        valid = F.to_date("end_ts") >= F.to_date("start_ts")
    else:
        valid = F.col("end_ts") >= F.col("start_ts")
    iv = intervals.filter(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & valid)
    iv = iv.withColumn(
        "_bucket",
        F.explode(F.sequence(_bucket(F.to_date("start_ts"), bucket_days), _bucket(F.to_date("end_ts"), bucket_days))),
    )
    iv_cols = [c for c in iv.columns if c not in ("sim_id", "_bucket")]
    iv = iv.select("sim_id", "_bucket", *[F.col(c).alias(f"_iv_{c}") for c in iv_cols])
    bucket = F.col("_bucket") if "_bucket" in usage.columns else _bucket(F.col("usage_date"), bucket_days).alias("_bucket")
    u = usage.select("sim_id", "area", "ts", "usage_date", "usage_mb", *[c for c in carry if c != "_bucket"], bucket)
    if by_date:
        inside = (F.col("usage_date") >= F.to_date("_iv_start_ts")) & (F.col("usage_date") <= F.to_date("_iv_end_ts"))
    else:
        inside = (F.col("ts") >= F.col("_iv_start_ts")) & (F.col("ts") <= F.col("_iv_end_ts"))
    j = u.join(iv, ["sim_id", "_bucket"], "inner").filter(inside)
    return j.select(
        "sim_id",
        *[F.col(f"_iv_{c}").alias(c) for c in iv_cols],
        "area",
        "ts",
        "usage_date",
        "usage_mb",
        month_label(F.col("_iv_start_ts")).alias("month"),
        *carry,
    )


def usage_by_day(readings: DataFrame, intervals: DataFrame, bucket_days: int = 7, keep: Sequence[str] = ()) -> DataFrame:
    """MB per interval, visited area and usage date, for every date that the interval touches.

    ``usage_mb`` counts readings from the interval's start to its end, ``outside_mb`` the date's other readings; each is
    null without any. This compact grain feeds facts, costs and area rollups. A date lies in one time bucket, so readings
    are summed where they were attributed and aren't moved again. ``keep`` names further columns of the intervals.
    """
    # plans are looked up in a hash table for each part of the readings, so readings, by far the larger side, aren't sorted
    held = attribute_usage(readings, intervals.hint("shuffle_hash"), bucket_days, by_date=True, carry=["_bucket"])
    inside = (F.col("ts") >= F.col("start_ts")) & (F.col("ts") <= F.col("end_ts"))
    return held.groupBy("sim_id", "_bucket", "package", "start_ts", "end_ts", "quota_mb", *keep, "area", "usage_date").agg(
        F.sum(F.when(inside, F.col("usage_mb"))).alias("usage_mb"),
        F.sum(F.when(~inside, F.col("usage_mb"))).alias("outside_mb")).drop("_bucket")


def usage_by_area(readings: DataFrame, intervals: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Attributed MB per SIM, start of its plan, visited area and time bucket: what totals, costs and areas of plans need.

    Of a SIM's plans that start together only one holds usage, as ``trim_overlaps`` leaves them, so the start tells the
    plan and no package is moved or compared.
    """
    plans = intervals.select("sim_id", "start_ts", "end_ts").hint("shuffle_hash")
    held = attribute_usage(readings, plans, bucket_days, carry=["_bucket"])
    return held.groupBy("sim_id", "_bucket", "start_ts", "area").agg(F.sum("usage_mb").alias("usage_mb")).drop("_bucket")


def attributed_daily(by_day: DataFrame) -> DataFrame:
    """Attributed MB per interval, visited area and usage date, with the interval's start month."""
    return by_day.filter(F.col("usage_mb").isNotNull()).drop("outside_mb").withColumn("month", month_label("start_ts"))


def area_usage(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """MB per observed (sim_id, package, grp, quota_mb, area, start month); null areas dropped."""
    g = catalog.select("package", "grp")
    return (
        daily.filter(F.col("area").isNotNull())
        .join(g, "package", "left")
        .groupBy("sim_id", "package", "grp", "quota_mb", "area", "month")
        .agg(F.sum("usage_mb").alias("usage_mb"))
    )


def sim_area(attributed: DataFrame) -> DataFrame:
    """Total attributed MB per (sim_id, area)."""
    return attributed.groupBy("sim_id", "area").agg(F.sum("usage_mb").alias("usage_mb"))


def subscription_facts(intervals: DataFrame, daily: DataFrame, catalog: DataFrame,
                       ratio_caps: dict = config.RATIO_CAPS) -> DataFrame:
    """One row per interval, used or not: MB (2 places), active dates, sorted areas and capped ratio.

    Dates are marked in one number for each 64 days of a plan, so they are counted without collecting or sorting them.
    """
    day = F.date_diff("usage_date", F.to_date("start_ts"))
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(64)))
    spans = daily.groupBy(*INTERVAL_KEY, F.floor(day / F.lit(64)).alias("_span")).agg(
        F.sum("usage_mb").alias("_mb"), F.bit_or(mark).alias("_marks"), F.collect_set("area").alias("_areas"))
    used = spans.groupBy(*INTERVAL_KEY).agg(
        F.sum("_mb").alias("_mb"), F.sum(F.bit_count("_marks")).alias("_days"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("_areas")))).alias("_areas"))
    return _facts(intervals.join(used, INTERVAL_KEY, "left"), catalog, ratio_caps)


def costed_facts(intervals: DataFrame, priced: DataFrame, catalog: DataFrame, fx: float = config.FX_IDR_PER_CNY,
                 ratio_caps: dict = config.RATIO_CAPS) -> DataFrame:
    """The rows of ``subscription_facts`` with ``cost_cny`` and ``cost_idr``, from one pass over daily usage with its rates.

    Plans of a SIM that start together share one cost. Only the last of them holds usage, as ``trim_overlaps`` leaves
    them: the others end before they start. So usage is summed by SIM and start, and no text has to be compared.
    """
    at = ["sim_id", "start_ts"]
    used = priced.groupBy(*at).agg(*_use(), _raw_cost())
    rows = intervals.join(used, at, "left")
    own = {c: F.when(F.col("end_ts") >= F.col("start_ts"), F.col(c)) for c in ("_mb", "_days", "_areas")}
    return _facts(rows.withColumns(own), catalog, ratio_caps, _costs(fx))


def plan_costs(intervals: DataFrame, priced: DataFrame, fx: float = config.FX_IDR_PER_CNY) -> DataFrame:
    """Use and cost of each interval as in ``costed_facts``, from usage of any grain with its rates."""
    used = priced.groupBy("sim_id", "start_ts").agg(F.sum("usage_mb").alias("_mb"), _raw_cost())
    own = F.when(F.col("end_ts") >= F.col("start_ts"), F.col("_mb"))
    return intervals.join(used, ["sim_id", "start_ts"], "left").select(
        *INTERVAL_KEY, "end_ts", round_half_even(F.coalesce(own, F.lit(0.0)), 2).alias("usage_mb"),
        F.col("quota_mb").cast("long").alias("quota_mb"), *_costs(fx))


def _use() -> list[Column]:
    return [
        F.sum("usage_mb").alias("_mb"),
        F.size(F.collect_set("usage_date")).alias("_days"),  # at most the days of a plan, and combined before the shuffle
        F.sort_array(F.collect_set("area")).alias("_areas"),
    ]


def _facts(used: DataFrame, catalog: DataFrame, ratio_caps: dict, more: Sequence[Column] = ()) -> DataFrame:
    f = used.join(catalog.select("package", "fact_type", "grp"), "package", "left")
    usage_mb = round_half_even(F.coalesce(F.col("_mb"), F.lit(0.0)), 2)
    cap = F.lit(1.0)
    for t, v in ratio_caps.items():
        cap = F.when(F.col("fact_type") == t, F.lit(v)).otherwise(cap)
    raw_ratio = F.when(F.col("quota_mb") == 0, F.lit(0.0)).otherwise(usage_mb / F.col("quota_mb"))
    ratio = round_half_even(F.least(F.coalesce(raw_ratio, F.lit(0.0)), cap), 2)
    return f.select(
        "sim_id",
        "package",
        "start_ts",
        "end_ts",
        "fact_type",
        "grp",
        month_label("start_ts").alias("month"),
        F.col("quota_mb").cast("long").alias("quota_mb"),
        usage_mb.alias("usage_mb"),
        F.coalesce(F.col("_days"), F.lit(0)).cast("int").alias("active_days"),
        F.coalesce(F.col("_areas"), F.array().cast("array<string>")).alias("areas"),
        ratio.alias("ratio"),
        "span_days",
        *more,
    )


def subscription_cost(intervals: DataFrame, daily: DataFrame, rates: DataFrame, fallback: DataFrame,
                      fx: float = config.FX_IDR_PER_CNY) -> DataFrame:
    """Cost of each interval's usage: sum of MB / 1024 x area rate; a null area takes the median rate.

    IDR is the unrounded CNY x fx rounded to 2 places, CNY is rounded to 4 places; no usage costs 0.
    The per-area rates join the compact daily grain, never the raw readings.
    """
    # summed over dates first, so that a busy area brings one row per subscription to the rates
    by_area = daily.groupBy("sim_id", "start_ts", "area").agg(F.sum("usage_mb").alias("usage_mb"))
    priced = by_area.join(rates.select("area", "cny_per_gb"), "area", "left").crossJoin(F.broadcast(fallback))
    return priced_usage_cost(intervals, priced.withColumn("cny_per_gb", F.coalesce("cny_per_gb", "median_rate")), fx)


def priced_usage_cost(intervals: DataFrame, priced: DataFrame, fx: float = config.FX_IDR_PER_CNY) -> DataFrame:
    """Cost of each interval from its usage, of which every row has its rate ``cny_per_gb``."""
    keys = intervals.select("sim_id", "start_ts").distinct()
    cost = priced.groupBy("sim_id", "start_ts").agg(_raw_cost())
    return keys.join(cost, ["sim_id", "start_ts"], "left").select("sim_id", "start_ts", *_costs(fx))


def _raw_cost() -> Column:
    return F.sum(F.col("usage_mb") / 1024.0 * F.col("cny_per_gb")).alias("_raw")


def _costs(fx: float) -> list[Column]:
    raw = F.coalesce(F.col("_raw"), F.lit(0.0))
    return [round_half_even(raw, 4).alias("cost_cny"), round_half_even(raw * F.lit(fx), 2).alias("cost_idr")]


# ---------------------------------------------------------------- summaries

def usage_pivot(area_usage_df: DataFrame) -> DataFrame:
    """Per (grp, sim_id, package, quota_mb): MB and share of the quota by visited area.

    ``areas`` maps each upper-cased area label, with runs of other than word characters as '_', to its
    ``usage_mb`` and ``quota_share`` (null without a quota). A map holds the areas a plan visited, so rows stay
    small however many areas there are.
    """
    keys = ["grp", "sim_id", "package", "quota_mb"]
    label = F.regexp_replace(F.upper("area"), r"(?U)\W+", "_")
    mb = area_usage_df.groupBy(*keys, label.alias("label")).agg(F.sum("usage_mb").alias("usage_mb"))
    value = F.struct("usage_mb", F.try_divide(F.col("usage_mb"), F.col("quota_mb")).alias("quota_share"))
    entries = F.sort_array(F.collect_list(F.struct("label", value.alias("value"))))
    return mb.groupBy(*keys).agg(F.map_from_entries(entries).alias("areas"))


def area_reach(area_usage_df: DataFrame) -> DataFrame:
    """Distinct SIMs per (grp, area) and their share of the group's distinct SIMs (long form)."""
    au = area_usage_df.filter(F.col("grp").isNotNull() & F.col("area").isNotNull())
    per_area = au.groupBy("grp", "area").agg(F.count_distinct("sim_id").alias("sims"))
    per_grp = au.groupBy("grp").agg(F.count_distinct("sim_id").alias("group_sims"))
    return per_area.join(per_grp, "grp").select(
        "grp", "area", "sims", "group_sims", (F.col("sims") / F.col("group_sims")).alias("share")
    )


def area_reach_approx(area_usage_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Area reach with HyperLogLog++ distinct counts: bounded memory per group at any history size."""
    au = area_usage_df.filter(F.col("grp").isNotNull() & F.col("area").isNotNull())
    per_area = au.groupBy("grp", "area").agg(F.approx_count_distinct("sim_id", rsd).alias("sims"))
    per_grp = au.groupBy("grp").agg(F.approx_count_distinct("sim_id", rsd).alias("group_sims"))
    return per_area.join(per_grp, "grp").select(
        "grp", "area", "sims", "group_sims", (F.col("sims") / F.col("group_sims")).alias("share")
    )


def reach_by_region(reach: DataFrame, destinations: DataFrame, region_group: str) -> DataFrame:
    """Area reach for the groups of one region group; groups absent from the map count as OTHER.

    A group whose destinations lie in several region groups belongs to each of them.
    """
    of = destinations.groupBy(F.upper("grp").alias("_upper")).agg(F.collect_set("region_group").alias("_region_groups"))
    known = reach.join(F.broadcast(of), F.upper("grp") == F.col("_upper"), "left")
    inside = F.array_contains(F.coalesce("_region_groups", F.array(F.lit("OTHER"))), region_group)
    return known.filter(inside & (F.col("sims") > 0)).select("grp", "area", "sims", "share")


def _ratio_stats():
    return [
        F.avg("ratio").alias("mean_ratio"),
        F.min("ratio").alias("min_ratio"),
        F.median("ratio").alias("median_ratio"),
        F.max("ratio").alias("max_ratio"),
    ]


def utilisation_summary(facts: DataFrame, low_fixed: float = config.LOW_USE_FIXED,
                        low_other: float = config.LOW_USE_OTHER) -> DataFrame:
    """Per (fact_type, grp): distinct SIMs, ratio statistics, rows at or below the low-use threshold.

    ``above`` is distinct SIMs minus low rows and can be negative; ``rows`` is the true row count.
    The exact median keeps one counter per distinct ratio (at most 301 values), so memory is bounded.
    """
    thr = F.when(F.col("fact_type") == "fixed", F.lit(low_fixed)).otherwise(F.lit(low_other))
    g = facts.groupBy("fact_type", "grp").agg(
        F.count_distinct("sim_id").alias("sims"),
        *_ratio_stats(),
        F.count_if(F.col("ratio") <= thr).alias("low_rows"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.select(
        "fact_type", "grp", "sims", "mean_ratio", "min_ratio", "median_ratio", "max_ratio", "low_rows",
        (F.col("sims") - F.col("low_rows")).alias("above"), "rows",
    )


def monthly_utilisation(facts: DataFrame) -> DataFrame:
    """Per (start month, fact_type): distinct SIMs and ratio mean, min, median and max."""
    g = facts.groupBy("month", "fact_type").agg(F.count_distinct("sim_id").alias("sims"), *_ratio_stats())
    return g.select("month", month_start_of_label("month").alias("month_start"), "fact_type", "sims",
                    "mean_ratio", "min_ratio", "median_ratio", "max_ratio")


def base_factor(facts: DataFrame) -> DataFrame:
    """Per fact_type: distinct SIMs and the plain (unweighted) mean ratio."""
    return facts.groupBy("fact_type").agg(F.count_distinct("sim_id").alias("sims"), F.avg("ratio").alias("mean_ratio"))
