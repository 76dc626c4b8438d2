"""How customers travel, use their plans and buy again.

Counts of SIMs and quantiles over any span of months come from small summaries stored per month, which merge: nothing
of the usage is read again to answer a new question.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamledger.functions import elapsed_days, round_half_even, strip_text

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
#: Sizes of the summaries: relative error of SIM counts under 1%, of ranks under 0.5%.
THETA_LOG_SIZE, KLL_SIZE = 14, 800


def visited_countries(usage: DataFrame, mcc: DataFrame) -> DataFrame:
    """Readings of known SIMs with ``mapped``, the country of their label's network code, null if it has none."""
    code = F.substring(strip_text("area"), 1, 3)
    table = F.broadcast(mcc.select(F.col("mcc").alias("_code"), F.col("country").alias("mapped")))
    return usage.filter(F.col("sim_id") != "").join(table, code == F.col("_code"), "left").drop("_code")


# ---------------------------------------------------------------- trips

def trips(usage: DataFrame, mcc: DataFrame, gap_hours: int = 72) -> DataFrame:
    """Each SIM's trips: readings of which none is more than ``gap_hours`` (24 at least) after the one before.

    Columns: ``trip_start``, ``trip_end`` (first and last reading), ``readings``, ``usage_mb`` and ``countries`` in the
    order of their first reading, equal times by name. Labels without a known code count as countries; null ones don't.

    Readings of one day always belong together, so they are summed by day first. A SIM then has as many rows as days,
    however busy it is.
    """
    if gap_hours < 24:
        raise ValueError("readings of one day must belong to one trip")
    seen = visited_countries(usage, mcc).withColumn("country", F.coalesce("mapped", strip_text("area")))
    by_country = seen.groupBy("sim_id", "usage_date", "country").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("usage_mb").alias("mb"))
    visit = F.when(F.col("country").isNotNull(), F.struct("first", "country"))
    days = by_country.groupBy("sim_id", "usage_date").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("mb").alias("mb"), F.collect_list(visit).alias("visits"))
    by_sim = Window.partitionBy("sim_id").orderBy("usage_date")
    apart = F.timestamp_diff("MICROSECOND", F.lag("last").over(by_sim), F.col("first")) > gap_hours * 3_600_000_000
    days = days.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("trip", F.sum("starts").over(by_sim))
    found = days.groupBy("sim_id", "trip").agg(
        F.min("first").alias("trip_start"), F.max("last").alias("trip_end"), F.sum("n").alias("readings"), F.sum("mb").alias("usage_mb"),
        F.array_sort(F.flatten(F.collect_list("visits"))).alias("visits"))
    return found.select("sim_id", "trip_start", "trip_end", "readings", "usage_mb",
                        F.array_distinct(F.transform("visits", lambda v: v["country"])).alias("countries"))


# ---------------------------------------------------------------- countries visited by the same SIMs

def monthly_visitors(usage: DataFrame, mcc: DataFrame) -> DataFrame:
    """(``month_start``, ``country``, ``sims``): a sketch of the SIMs that used data in each country each month."""
    seen = visited_countries(usage, mcc).filter("mapped is not null")
    return seen.groupBy(F.trunc("usage_date", "month").alias("month_start"), F.col("mapped").alias("country")).agg(
        F.theta_sketch_agg("sim_id", THETA_LOG_SIZE).alias("sims"))


def _months(summary: DataFrame, first: str | None, last: str | None) -> DataFrame:
    """The summary's rows from the first to the last month given as yyyy-MM, both included."""
    for bound, inside in ((first, F.col("month_start") >= F.lit(f"{first}-01").cast("date")), (last, F.col("month_start") <= F.lit(f"{last}-01").cast("date"))):
        summary = summary if bound is None else summary.filter(inside)
    return summary


def pair_reach(visitors: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """For each pair of countries, how many SIMs used data in each and in both, from monthly sketches (estimates)."""
    each = _months(visitors, first, last).groupBy("country").agg(F.theta_union_agg("sims", THETA_LOG_SIZE).alias("sims"))
    a, b = each.alias("a"), each.alias("b")  # one row per country
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return a.join(b, F.col("a.country") < F.col("b.country")).select(
        F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b"), estimate("a.sims").alias("sims_a"), estimate("b.sims").alias("sims_b"),
        estimate(F.theta_intersection("a.sims", "b.sims")).alias("sims_both"))


# ---------------------------------------------------------------- utilisation

def monthly_utilisation_sketches(facts: DataFrame) -> DataFrame:
    """Per start month and plan type: the number of facts with a quota, and sketches of two of their measures.

    These are usage as a share of the quota, uncapped, and GB per active day.
    """
    ratio = F.col("usage_mb") / F.col("quota_mb")
    per_day = F.col("usage_mb") / 1024.0 / F.greatest(F.col("active_days"), F.lit(1))
    return facts.filter(F.col("quota_mb") > 0).groupBy(F.trunc("start_ts", "month").alias("month_start"), "fact_type").agg(
        F.count(F.lit(1)).alias("facts"), F.kll_sketch_agg_double(ratio, KLL_SIZE).alias("ratio"), F.kll_sketch_agg_double(per_day, KLL_SIZE).alias("per_day"))


def utilisation_quantiles(sketches: DataFrame, first: str | None = None, last: str | None = None, points: Sequence[float] = QUANTILES) -> DataFrame:
    """Per plan type and each of ``points``, that quantile of both measures over the start months given."""
    merged = _months(sketches, first, last).groupBy("fact_type").agg(
        F.sum("facts").alias("facts"), F.kll_merge_agg_double("ratio", KLL_SIZE).alias("ratio"), F.kll_merge_agg_double("per_day", KLL_SIZE).alias("per_day"))
    at = F.array(*[F.lit(float(p)) for p in points])
    value = lambda sketch: F.kll_sketch_get_quantile_double(sketch, at)
    rows = F.arrays_zip(at.alias("p"), value("ratio").alias("usage_ratio"), value("per_day").alias("gb_per_day"))
    return merged.select("fact_type", "facts", F.explode(rows).alias("q")).select("fact_type", "q.p", "facts", "q.usage_ratio", "q.gb_per_day")


# ---------------------------------------------------------------- renewals

def renewal_curve(subscriptions: DataFrame, catalog: DataFrame, as_of: Column | None = None) -> DataFrame:
    """How soon SIMs buy their next plan: per plan length and day after the start, the share renewed by then.

    Plans without a next one are followed up to ``as_of`` (default: the latest start) and count as unfinished: they are
    at risk until then (the Kaplan-Meier estimate). Of plans of a SIM that start together, one counts.
    """
    plans = subscriptions.filter(F.col("sim_id") != "").groupBy("sim_id", "start_ts").agg(F.min("package").alias("package"))
    end = plans.agg(F.max("start_ts").alias("as_of")) if as_of is None else plans.sparkSession.range(1).select(as_of.alias("as_of"))
    plans = plans.crossJoin(F.broadcast(end)).filter("start_ts <= as_of")
    following = F.lead("start_ts").over(Window.partitionBy("sim_id").orderBy("start_ts"))  # a SIM has few plans
    plans = plans.withColumn("next", following).join(catalog.select("package", F.col("days").alias("plan_days")), "package", "left")
    by_day = plans.groupBy("plan_days", elapsed_days("start_ts", F.coalesce("next", "as_of")).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("plans"), F.count("next").alias("renewals"))
    length = Window.partitionBy("plan_days")  # as many rows as days
    later = length.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    left = by_day.withColumn("at_risk", F.sum("plans").over(later)).filter("renewals > 0")
    earlier = length.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return left.select("plan_days", "day", "at_risk", "renewals", (1 - F.product(1 - F.col("renewals") / F.col("at_risk")).over(earlier)).alias("renewed_share"))


# ---------------------------------------------------------------- SIM lookup by area

def sim_area_costs(sim_area: DataFrame, labels: DataFrame, rates: DataFrame, facts: DataFrame, costs: DataFrame) -> DataFrame:
    """Per SIM and visited area: usage, the country's roaming rate and the area's part of the SIM's real cost.

    The cost is shared out by MB, so it need not equal MB times rate. Areas without a network code or rate show the
    upper middle one of all rates.
    """
    ordered = rates.agg(F.sort_array(F.collect_list("cny_per_gb")).alias("all"))  # one rate per country
    middle = ordered.select(F.get("all", F.floor(F.size("all") / 2).cast("int")).alias("middle"))
    total = facts.groupBy("sim_id").agg(F.sum("usage_mb").alias("sim_mb")).join(
        costs.groupBy("sim_id").agg(F.sum("cost_cny").alias("sim_cny"), F.sum("cost_idr").alias("sim_idr")), "sim_id", "left")
    visited = sim_area.groupBy("sim_id").agg(F.sum("usage_mb").alias("visited_mb"))
    j = (sim_area.filter("sim_id is not null").join(labels, "area", "left").join(F.broadcast(rates.select("country", F.col("cny_per_gb").alias("rate"))), "country", "left")
         .join(total, "sim_id", "left").join(visited, "sim_id").crossJoin(F.broadcast(middle)))
    part = lambda whole: F.when(F.coalesce(whole, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("usage_mb") / whole)
    cost = part(F.col("sim_mb"))
    return j.select("sim_id", "area", "country", "prefix", round_half_even("usage_mb", 2).alias("usage_mb"),
                    F.when(F.col("prefix") == "", F.col("middle")).otherwise(F.coalesce("rate", "middle")).alias("cny_per_gb"),
                    round_half_even(cost * F.coalesce("sim_cny", F.lit(0.0)), 4).alias("cost_cny"), round_half_even(cost * F.coalesce("sim_idr", F.lit(0.0)), 2).alias("cost_idr"),
                    round_half_even(part(F.col("visited_mb")) * 100.0, 1).alias("share_pct"))
