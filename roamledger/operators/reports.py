"""BI reports over costed facts and per-SIM area usage, the cost-variance report and the SIM lookup.

Every report is a grouped aggregate over facts (one row per expired subscription) or over the
(sim_id, area) rollup; SIM-level figures are aggregated first and joined, so no report ever
collects a SIM's raw readings. Dates are fixed by an ``as_of`` argument, never read from the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamledger import config
from roamledger.functions import digits_only, elapsed_days, round_half_even, strip_text

SEGMENTS = ["Short Trip", "Week Trip", "Extended", "Long Stay", "Unknown"]
TIERS = ["Lite", "Standard", "Plus", "Unlimited"]
TOTAL = "TOTAL"


def _r(col, places: int) -> Column:
    return round_half_even(F.col(col) if isinstance(col, str) else col, places)


def _as_of(as_of) -> Column:
    return F.lit(str(as_of)).cast("date").cast("timestamp_ntz")


# ---------------------------------------------------------------- facts and areas

def segment_facts(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each costed fact with duration segment, quota tier, capped usage percent and GB."""
    cat = catalog.select("package", F.col("days").alias("_name_days"))
    f = facts.join(cat, "package", "left")
    days = F.coalesce(F.col("_name_days"), elapsed_days("start_ts", "end_ts").cast("int"))
    segment = (
        F.when(days.isNull(), "Unknown").when(days <= 3, "Short Trip").when(days <= 7, "Week Trip")
        .when(days <= 14, "Extended").otherwise("Long Stay")
    )
    qgb = F.col("quota_mb") / 1024.0
    tier = F.when(qgb <= 3, "Lite").when(qgb <= 10, "Standard").when(qgb <= 20, "Plus").otherwise("Unlimited")
    pct = F.when(F.coalesce(F.col("quota_mb"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(100.0), F.col("usage_mb") / F.col("quota_mb") * 100.0))
    return f.select(
        "sim_id", "package", "start_ts", "end_ts", days.alias("days"), segment.alias("segment"),
        tier.alias("tier"), _r(pct, 1).alias("usage_pct"), _r(F.col("usage_mb") / 1024.0, 2).alias("gb"),
        F.coalesce(F.col("cost_idr"), F.lit(0.0)).alias("cost_idr"), "usage_mb", "quota_mb",
    )


def sim_totals(facts: DataFrame) -> DataFrame:
    """Per SIM: total fact MB and total IDR cost."""
    return facts.groupBy("sim_id").agg(
        F.sum("usage_mb").alias("sim_mb"), F.sum(F.coalesce(F.col("cost_idr"), F.lit(0.0))).alias("sim_cost"))


def allocate_cost(sim_area: DataFrame, facts: DataFrame) -> DataFrame:
    """Split each SIM's total cost over its areas in proportion to MB; 0 when the SIM used nothing."""
    j = sim_area.join(sim_totals(facts), "sim_id", "left")
    cost = F.when(F.coalesce(F.col("sim_mb"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        F.col("usage_mb") / F.col("sim_mb") * F.col("sim_cost"))
    return j.select("sim_id", "area", "usage_mb", cost.alias("cost_idr"))


def top_areas(sim_area: DataFrame, labels: DataFrame, n: int = 2) -> DataFrame:
    """Each SIM's n heaviest areas as 'country (x GB, y%)' joined by ', ' (ties by area)."""
    tot = sim_area.groupBy("sim_id").agg(F.sum("usage_mb").alias("_tot"))
    j = sim_area.join(tot, "sim_id").join(labels.select("area", "country"), "area", "left")
    w = Window.partitionBy("sim_id").orderBy(F.col("usage_mb").desc(), F.col("area"))
    j = j.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    share = _r(F.coalesce(F.try_divide(F.col("usage_mb") * 100.0, F.col("_tot")), F.lit(0.0)), 1)
    text = F.format_string("%s (%s GB, %s%%)", F.coalesce("country", "area"),
                           _r(F.col("usage_mb") / 1024.0, 2).cast("string"), share.cast("string"))
    g = j.groupBy("sim_id").agg(F.sort_array(F.collect_list(F.struct("_rn", text.alias("t")))).alias("_e"))
    return g.select("sim_id", F.array_join(F.transform("_e", lambda e: e["t"]), ", ").alias("top_areas"))


def heaviest_country(sim_area: DataFrame, labels: DataFrame) -> DataFrame:
    """Per SIM, the visited country with the most MB over all its networks (ties by name)."""
    named = sim_area.join(labels.select("area", "country"), "area", "left")
    mb = named.groupBy("sim_id", F.coalesce("country", "area").alias("country")).agg(F.sum("usage_mb").alias("mb"))
    best = mb.groupBy("sim_id").agg(F.min(F.struct((-F.col("mb")).alias("mb"), "country")).alias("b"))
    return best.select("sim_id", F.col("b.country").alias("top_country"))


def _mode(col: str) -> Column:
    """Most frequent value, ties to the smallest."""
    return F.mode(col, deterministic=True)


def executive_summary(seg: DataFrame, as_of) -> DataFrame:
    """One headline row of SIMs, usage, quota and cost as of a date."""
    a = _as_of(as_of)
    soon = F.date_add(F.lit(str(as_of)).cast("date"), 3).cast("timestamp_ntz")
    g = seg.agg(
        F.to_date(F.min("start_ts")).alias("period_start"),
        F.to_date(F.max("start_ts")).alias("period_end"),
        F.count_distinct("sim_id").alias("sims"),
        F.count_distinct(F.when(F.col("end_ts") >= a, F.col("sim_id"))).alias("active"),
        F.count_distinct(F.when(F.col("end_ts") < a, F.col("sim_id"))).alias("expired"),
        F.count_distinct(F.when((F.col("end_ts") >= a) & (F.col("end_ts") <= soon), F.col("sim_id"))).alias(
            "ending_soon"),
        F.sum("usage_mb").alias("_mb"),
        F.sum("quota_mb").alias("_q"),
        F.sum("cost_idr").alias("_cost"),
        F.count_if(F.col("usage_pct") < 20).alias("rows_under_20"),
        F.count_if(F.col("usage_pct") > 80).alias("rows_over_80"),
    )
    return g.select(
        "period_start", "period_end", "sims", "active", "expired", "ending_soon",
        _r(F.coalesce(F.col("_mb"), F.lit(0.0)) / 1024.0, 2).alias("total_gb"),
        _r(F.coalesce(F.col("_q"), F.lit(0)).cast("double") / 1024.0, 2).alias("quota_gb"),
        _r(F.coalesce(F.col("_cost"), F.lit(0.0)), 0).alias("total_cost"),
        _r(F.try_divide(F.col("_mb") / 1024.0, F.col("sims")), 2).alias("gb_per_sim"),
        _r(F.try_divide(F.col("_cost"), F.col("sims")), 0).alias("cost_per_sim"),
        _r(F.coalesce(F.try_divide(F.col("_mb") * 100.0, F.col("_q").cast("double")), F.lit(0.0)), 1).alias(
            "usage_pct"),
        "rows_under_20", "rows_over_80",
    )


def usage_by_country(allocated: DataFrame, labels: DataFrame) -> DataFrame:
    """Usage and allocated cost per (country, network prefix)."""
    j = allocated.join(labels.select("area", "country", "prefix"), "area", "left").withColumn(
        "country", F.coalesce("country", "area")).withColumn("prefix", F.coalesce("prefix", F.lit("")))
    g = j.groupBy("country", "prefix").agg(
        F.count_distinct("sim_id").alias("sims"), F.sum("usage_mb").alias("mb"), F.sum("cost_idr").alias("_cost"))
    total = g.agg(F.sum("mb").alias("_all"))
    g = g.crossJoin(F.broadcast(total)).withColumn("gb", _r(F.col("mb") / 1024.0, 2))
    return g.select(
        "country", "prefix", "sims", "mb", "gb",
        _r(F.coalesce(F.try_divide(F.col("mb") * 100.0, F.col("_all")), F.lit(0.0)), 1).alias("share"),
        _r("_cost", 0).alias("cost"),
        F.when(F.col("gb") == 0, F.lit(0.0)).otherwise(_r(F.col("_cost") / F.col("gb"), 0)).alias("cost_per_gb"),
        _r(F.col("gb") / F.col("sims"), 4).alias("gb_per_sim"),
    )


def _band_counts() -> list[Column]:
    return [
        F.count_distinct(F.when(F.col("usage_pct") < 30, F.col("sim_id"))).alias("sims_under_30"),
        F.count_distinct(F.when(F.col("usage_pct") > 80, F.col("sim_id"))).alias("sims_over_80"),
    ]


def by_duration(seg: DataFrame, top_country: DataFrame) -> DataFrame:
    """Per duration segment: SIMs, means, total cost, low and high users and the typical top country."""
    j = seg.join(top_country, "sim_id", "left")
    g = j.groupBy("segment").agg(
        F.count_distinct("sim_id").alias("sims"),
        _r(F.avg("usage_pct"), 1).alias("mean_usage_pct"),
        _r(F.avg("gb"), 2).alias("mean_gb"),
        _r(F.avg("cost_idr"), 0).alias("mean_cost"),
        _r(F.sum("cost_idr"), 0).alias("total_cost"),
        *_band_counts(),
        _mode("top_country").alias("top_country"),
    )
    return g


TIER_ORDER = ["Lite", "Standard", "Plus", "Unlimited"]


def by_quota_tier(seg: DataFrame) -> DataFrame:
    """Per quota tier, from the smallest: SIMs, mean usage and cost, low and high users, cost per quota GB."""
    g = seg.groupBy("tier").agg(
        F.count_distinct("sim_id").alias("sims"),
        _r(F.avg("usage_pct"), 1).alias("mean_usage_pct"),
        _r(F.avg("cost_idr"), 0).alias("mean_cost"),
        *_band_counts(),
        F.sum("cost_idr").alias("_c"),
        F.sum(F.col("quota_mb") / 1024.0).alias("_qgb"),
    )
    per_gb = F.when(F.coalesce(F.col("_qgb"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(_r(F.col("_c") / F.col("_qgb"), 0))
    return g.select("tier", "sims", "mean_usage_pct", "mean_cost", "sims_under_30", "sims_over_80",
                    per_gb.alias("cost_per_quota_gb")).orderBy(F.array_position(F.lit(TIER_ORDER), F.col("tier")))


def duration_quota_cube(seg: DataFrame) -> DataFrame:
    """SIMs, mean usage and mean cost per (segment, tier), both subtotals and the grand total."""
    g = seg.cube("segment", "tier").agg(
        F.grouping("segment").alias("_gs"), F.grouping("tier").alias("_gt"),
        F.count_distinct("sim_id").alias("sims"),
        _r(F.avg("usage_pct"), 1).alias("mean_usage_pct"),
        _r(F.avg("cost_idr"), 0).alias("mean_cost"),
    )
    return g.select(
        F.when(F.col("_gs") == 1, F.lit(TOTAL)).otherwise(F.col("segment")).alias("segment"),
        F.when(F.col("_gt") == 1, F.lit(TOTAL)).otherwise(F.col("tier")).alias("tier"),
        "sims", "mean_usage_pct", "mean_cost",
    )


def sim_rollup(seg: DataFrame) -> DataFrame:
    """Per SIM: first package and segment by start, total GB and cost, mean usage %, last end."""
    g = seg.groupBy("sim_id").agg(
        F.min(F.struct("start_ts", "package", "segment")).alias("_first"),
        F.sum("gb").alias("_gb"),
        F.sum("cost_idr").alias("cost"),
        F.avg("usage_pct").alias("_u"),
        F.max("end_ts").alias("last_end"),
    )
    return g.select("sim_id", F.col("_first.package").alias("package"), F.col("_first.segment").alias("segment"),
                    _r("_gb", 2).alias("gb"), "cost", "_u", "last_end")


def top_bottom(seg: DataFrame, as_of, n: int = 20) -> DataFrame:
    """The n heaviest SIMs by GB, and the n least-used SIMs still active on as_of."""
    s = sim_rollup(seg).withColumn("usage_pct", _r("_u", 1))
    cols = ["sim_id", "package", "segment", "gb", "cost", "usage_pct", "last_end"]
    top = s.orderBy(F.col("gb").desc(), F.col("sim_id")).limit(n).select(F.lit("TOP").alias("flag"), *cols)
    bottom = (
        s.filter(F.col("last_end") >= _as_of(as_of))
        .orderBy(F.col("_u").asc(), F.col("sim_id")).limit(n).select(F.lit("BOTTOM").alias("flag"), *cols)
    )
    return top.unionByName(bottom)


def sales_by_sim(orders: DataFrame) -> DataFrame:
    """Mean sale price per SIM (SIM ids compared on their digits)."""
    return orders.groupBy(digits_only("sim_id").alias("sim_id")).agg(F.avg("price").alias("sim_price"))


def package_profitability(seg: DataFrame, orders: DataFrame, top_country: DataFrame) -> DataFrame:
    """Per package: SIMs, mean usage, cost and price, margin before commission and SIM margin classes."""
    j = seg.join(sales_by_sim(orders), "sim_id", "left").join(top_country, "sim_id", "left")
    per_sim = j.groupBy("package", "sim_id").agg(F.avg("cost_idr").alias("_c"), F.first("sim_price").alias("_p"))
    m = (F.col("_p") - F.col("_c")) / F.col("_p") * 100.0
    cls = per_sim.filter(F.col("_p").isNotNull() & (F.col("_p") != 0)).groupBy("package").agg(
        F.count_if(m < 0).alias("loss_sims"),
        F.count_if((m >= 0) & (m < 30)).alias("low_sims"),
        F.count_if(m >= 30).alias("good_sims"),
    )
    g = j.groupBy("package").agg(
        F.count_distinct("sim_id").alias("sims"),
        _r(F.avg("usage_pct"), 1).alias("mean_usage_pct"),
        F.avg("cost_idr").alias("_cost"),
        F.avg("sim_price").alias("_price"),
        _mode("top_country").alias("top_country"),
    )
    out = g.join(cls, "package", "left")
    margin = _r(F.try_divide((F.col("_price") - F.col("_cost")) * 100.0, F.col("_price")), 1)
    return out.select(
        "package", "sims", "mean_usage_pct", _r("_cost", 0).alias("mean_cost"), _r("_price", 0).alias("mean_price"),
        margin.alias("margin_pct"),
        F.coalesce("loss_sims", F.lit(0)).cast("long").alias("loss_sims"),
        F.coalesce("low_sims", F.lit(0)).cast("long").alias("low_sims"),
        F.coalesce("good_sims", F.lit(0)).cast("long").alias("good_sims"),
        "top_country",
    )


def channel_performance(seg: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Per sales channel: SIMs, revenue, commission, cost and margin; each sale bears its SIM's cost."""
    per_sim = seg.groupBy("sim_id").agg(F.sum("cost_idr").alias("_cost"), F.avg("usage_pct").alias("_u"))
    o = orders.select(strip_text("channel").alias("channel"), "product_type", "price",
                      digits_only("sim_id").alias("sim_id"))
    j = o.join(per_sim, "sim_id", "inner").join(
        F.broadcast(rates),
        (F.lower(F.col("channel")) == F.col("_ch")) & (F.lower(strip_text("product_type")) == F.col("_pt")), "left")
    rate = F.coalesce(F.col("commission_rate"), F.lit(0.0))
    j = j.withColumn("_comm", F.col("price") * rate).withColumn("_net", F.col("price") - F.col("_comm"))
    j = j.withColumn("_margin", F.col("_net") - F.col("_cost"))
    row_pct = F.when(F.col("_net") > 0, F.col("_margin") / F.col("_net") * 100.0).otherwise(F.lit(0.0))
    g = j.groupBy("channel").agg(
        F.count_distinct("sim_id").alias("sims"),
        _r(F.sum("price"), 0).alias("gross"), _r(F.sum("_comm"), 0).alias("commission"),
        _r(F.sum("_net"), 0).alias("net"), _r(F.sum("_cost"), 0).alias("cost"),
        _r(F.sum("_margin"), 0).alias("margin"),
        _r(F.avg(row_pct), 1).alias("mean_margin_pct"), _r(F.avg("_u"), 1).alias("mean_usage_pct"),
    )
    return g


def country_package_matrix(seg: DataFrame, sim_area: DataFrame, labels: DataFrame, k: int = 10) -> DataFrame:
    """SIMs, mean usage and GB for the top k countries by MB crossed with the top k packages by SIMs.

    Both top-k lists are small ordered limits joined back as semi-joins; cells then aggregate per
    (country, package), and a TOTAL row sums SIMs and GB and averages usage over the cells.
    """
    sa = sim_area.join(labels.select("area", "country"), "area", "left").withColumn(
        "country", F.coalesce("country", "area"))
    countries = sa.groupBy("country").agg(F.sum("usage_mb").alias("_mb")).orderBy(
        F.col("_mb").desc(), F.col("country")).limit(k).select("country")
    sims = sim_rollup(seg).select("sim_id", "package", F.col("_u").alias("_u"))
    packages = sims.groupBy("package").agg(F.count_distinct("sim_id").alias("_n")).orderBy(
        F.col("_n").desc(), F.col("package")).limit(k).select("package")
    per_sim_country = sa.join(countries, "country", "left_semi").groupBy("sim_id", "country").agg(
        F.sum("usage_mb").alias("_mb"))
    cells = per_sim_country.join(sims.join(packages, "package", "left_semi"), "sim_id").groupBy(
        "country", "package").agg(
        F.count_distinct("sim_id").alias("sims"), F.avg("_u").alias("_u"), F.sum("_mb").alias("_mb"))
    cells = cells.select("country", "package", "sims", _r("_u", 1).alias("mean_usage_pct"),
                         _r(F.col("_mb") / 1024.0, 2).alias("gb"))
    total = cells.agg(
        F.sum("sims").alias("sims"), _r(F.avg("mean_usage_pct"), 1).alias("mean_usage_pct"),
        _r(F.sum("gb"), 2).alias("gb"),
    ).select(F.lit(TOTAL).alias("country"), F.lit(TOTAL).alias("package"), "sims", "mean_usage_pct", "gb")
    return cells.unionByName(total)


def churn_flags(seg: DataFrame, as_of) -> DataFrame:
    """Per SIM: days left, wasted cost and renewal-risk flags."""
    s = seg.groupBy("sim_id").agg(F.avg("usage_pct").alias("u"), F.max("end_ts").alias("_end"),
                                  F.sum("cost_idr").alias("cost"))
    r = F.floor(F.timestamp_diff("MICROSECOND", _as_of(as_of), F.col("_end")) / F.lit(86400000000.0)).cast("int")
    s = s.withColumn("days_left", r)
    u, d = F.col("u"), F.col("days_left")
    flags = F.array(
        F.when((d < 0) & (u < 10), F.lit("EXPIRED_UNUSED")),
        F.when((d >= 0) & (d <= 3) & (u < 30), F.lit("EXPIRING_SOON")),
        F.when(u > 95, F.lit("ANOMALY_HIGH")),
        F.when((d >= 0) & (u < 20), F.lit("UNDERUTILIZED")),
    )
    joined = F.array_join(F.filter(flags, lambda x: x.isNotNull()), ", ")
    flag = F.when(joined != "", joined).when((u >= 30) & (u <= 80), F.lit("GOOD")).otherwise(F.lit("NORMAL"))
    waste = _r(F.greatest(F.lit(0.0), 1.0 - u / 100.0) * F.col("cost"), 0)
    return s.select("sim_id", "days_left", _r(u, 1).alias("usage_pct"), "cost", waste.alias("waste"),
                    flag.alias("flags"))


def churn_alerts(flags: DataFrame) -> DataFrame:
    """Total waste and the number of expiring and anomalous SIMs."""
    return flags.agg(
        F.coalesce(F.sum("waste"), F.lit(0.0)).alias("total_waste"),
        F.count_distinct(F.when(F.col("flags").contains("EXPIRING_SOON"), F.col("sim_id"))).alias("expiring"),
        F.count_distinct(F.when(F.col("flags").contains("ANOMALY_HIGH"), F.col("sim_id"))).alias("anomalies"),
    )


INACTIVE_STATUSES = ["expired", "terminated", "inactive"]


def sim_profiles(ids: DataFrame, facts: DataFrame, subscriptions: DataFrame, sim_area: DataFrame) -> DataFrame:
    """Bulk SIM lookup: one profile row per requested id (ids compared on their digits).

    An id without digits names no SIM and is never found."""
    req = ids.select("sim_id").filter(F.col("sim_id").isNotNull()).distinct().withColumn(
        "_k", digits_only("sim_id"))
    # rows without an id belong to no SIM: they would all gather in one profile
    facts, subscriptions, sim_area = (t.filter(F.col("sim_id") != "") for t in (facts, subscriptions, sim_area))
    f = facts.groupBy(F.col("sim_id").alias("_k")).agg(
        F.sum("usage_mb").alias("usage_mb"), F.sum("cost_idr").alias("cost_idr"),
        F.sort_array(F.collect_list(F.struct("start_ts", "package", "end_ts", "usage_mb")), asc=False).alias("_h"),
    )
    s = subscriptions.groupBy(F.col("sim_id").alias("_k")).agg(
        F.max(F.struct("start_ts", "status")).alias("_latest"))
    tot = sim_area.groupBy(F.col("sim_id").alias("_k")).agg(F.sum("usage_mb").alias("_tot"))
    a = sim_area.withColumnRenamed("sim_id", "_k").join(tot, "_k").groupBy("_k").agg(
        F.sort_array(F.collect_list(F.struct(
            (-F.col("usage_mb")).alias("o"), F.col("area"), F.col("usage_mb"),
            _r(F.coalesce(F.try_divide(F.col("usage_mb") * 100.0, F.col("_tot")), F.lit(0.0)), 1).alias("share"),
        ))).alias("_a"))
    j = req.join(f, "_k", "left").join(s, "_k", "left").join(a, "_k", "left")
    status = F.col("_latest.status")
    hist_t = "array<struct<package:string,start_ts:timestamp_ntz,end_ts:timestamp_ntz,usage_mb:double>>"
    area_t = "array<struct<area:string,usage_mb:double,share:double>>"
    return j.select(
        "sim_id",
        (F.col("_h").isNotNull() | F.col("_latest").isNotNull()).alias("found"),
        "usage_mb", "cost_idr",
        status.alias("latest_status"),
        (F.col("_latest").isNotNull() & ~F.coalesce(F.lower(status).isin(*INACTIVE_STATUSES), F.lit(False))).alias(
            "active"),
        F.coalesce(F.transform("_h", lambda h: F.struct(h["package"].alias("package"), h["start_ts"].alias("start_ts"),
                                                        h["end_ts"].alias("end_ts"), h["usage_mb"].alias("usage_mb"))),
                   F.array().cast(hist_t)).alias("history"),
        F.coalesce(F.transform("_a", lambda x: F.struct(x["area"].alias("area"), x["usage_mb"].alias("usage_mb"),
                                                        x["share"].alias("share"))),
                   F.array().cast(area_t)).alias("areas"),
    )


# ---------------------------------------------------------------- cost variance

def cost_variance(area_usage_df: DataFrame, facts: DataFrame, area_rates_df: DataFrame, pkg_rates: DataFrame,
                  catalog: DataFrame, fx: float = config.VARIANCE_FX_IDR_PER_CNY) -> DataFrame:
    """Per (SIM, package, start month): actual roaming cost against the package's blended-rate estimate."""
    au = area_usage_df.join(area_rates_df.select("area", "cny_per_gb"), "area", "left")
    actual = au.groupBy("sim_id", "package", "month").agg(
        F.sum(F.col("usage_mb") / 1024.0 * F.col("cny_per_gb")).alias("_actual"),
        F.sort_array(F.collect_set("area")).alias("countries"))
    rows = facts.groupBy("sim_id", "package", "month").agg(F.sum("usage_mb").alias("_mb"))
    j = rows.join(actual, ["sim_id", "package", "month"], "left").join(
        pkg_rates.select("package", F.col("cny_per_gb").alias("_rate")), "package", "left").join(
        catalog.select("package", "dest"), "package", "left")
    gb = F.coalesce(F.col("_mb"), F.lit(0.0)) / 1024.0
    j = j.withColumn("gb", gb).withColumn("actual_cny", F.coalesce("_actual", F.lit(0.0)))
    j = j.withColumn("estimate_cny", F.col("_rate") * F.col("gb"))
    j = j.withColumn("variance_cny", F.col("actual_cny") - F.col("estimate_cny"))
    pct = F.when(F.col("estimate_cny") > 0, F.col("variance_cny") / F.col("estimate_cny") * 100.0).otherwise(
        F.lit(0.0))
    return j.select(
        "sim_id", "package", "month", F.coalesce("dest", F.lit("UNK")).alias("dest"), "gb",
        F.coalesce("countries", F.array().cast("array<string>")).alias("countries"),
        "actual_cny", "estimate_cny", "variance_cny", (F.col("variance_cny") * F.lit(fx)).alias("variance_idr"),
        pct.alias("variance_pct"),
    )


def _variance_sums() -> list[Column]:
    return [F.sum("actual_cny").alias("actual_cny"), F.sum("estimate_cny").alias("estimate_cny"),
            F.sum("variance_cny").alias("variance_cny"), F.sum("variance_idr").alias("variance_idr")]


def variance_by_package(variance: DataFrame) -> DataFrame:
    """Variance totals per package with a mean-of-row-percentages status."""
    g = variance.groupBy("package").agg(F.count_distinct("sim_id").alias("sims"), *_variance_sums(),
                                        _r(F.avg("variance_pct"), 2).alias("mean_pct"))
    status = F.when(F.col("mean_pct") > 0, "LOSS").when(F.col("mean_pct") <= -25, "GAIN").otherwise("NORMAL")
    return g.withColumn("status", status)


def variance_by_month(variance: DataFrame) -> DataFrame:
    """Variance totals per (month, dest) with a ratio-of-sums status."""
    g = variance.groupBy("month", "dest").agg(F.count_distinct("sim_id").alias("sims"), *_variance_sums())
    pct = _r(F.try_divide(F.col("variance_cny") * 100.0, F.when(F.col("estimate_cny") != 0, F.col("estimate_cny"))), 2)
    g = g.withColumn("pct", pct)
    status = F.when(F.col("pct") > 1, "LOSS").when(F.col("pct") <= -25, "GAIN").otherwise("NORMAL")
    return g.withColumn("status", status)
