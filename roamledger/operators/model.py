"""Utilisation model: expected share of quota used, for every SKU of the product grid.

Observed facts give package scores (shrunk toward their duration/quota cohort). Scores are pooled
exactly, by region and globally; every grid SKU then takes the best available evidence (exact,
regional, global, nearest duration or a fallback curve), is blended with a feasibility prior and is
made monotone in days by a grouped isotonic fit. The grid is bounded by the destination map, quota
list and day range, so everything after the package scores is small and independent of data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamledger import config
from roamledger.functions import round_half_even


def _tier_map(tiers: Mapping[str, float] = config.DAILY_TIERS_GB) -> Column:
    return F.create_map(*[x for k, v in tiers.items() for x in (F.lit(k), F.lit(float(v)))])


def is_fixed_token(quota: Column) -> Column:
    return F.coalesce(quota.contains("GB"), F.lit(False))


def is_daily_token(quota: Column, tiers: Mapping[str, float] = config.DAILY_TIERS_GB) -> Column:
    return F.coalesce(quota.isin(list(tiers)), F.lit(False))


def model_input(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Facts with a quota, with days (from the name), quota token, model type, SKU and destination."""
    cat = catalog.select("package", "days", "quota", "model_type", "sku", "dest")
    return facts.filter(F.col("quota_mb") > 0).select("sim_id", "package", "usage_mb", "active_days", "ratio").join(
        cat, "package", "left"
    )


def calibrate(mf: DataFrame) -> DataFrame:
    """Per (model_type, quota): median GB per active day, median activity rate and distinct SIMs."""
    gb_day = (F.col("usage_mb") / 1024.0) / F.greatest(F.col("active_days"), F.lit(1))
    activity = F.least(F.lit(1.0), F.col("active_days") / F.greatest(F.coalesce(F.col("days"), F.lit(0)), F.lit(1)))
    return mf.groupBy("model_type", "quota").agg(
        F.median(gb_day).alias("gb_per_active_day"),
        F.median(activity).alias("activity"),
        F.count_distinct("sim_id").alias("sims"),
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on keys where nulls match each other (a null-days cohort is its own cohort)."""
    r = right.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_k_{k}" for k in keys])


def package_scores(mf: DataFrame, shrink_sims: int = config.SHRINK_SIMS, counted: bool = False) -> DataFrame:
    """Per package: P50 and P75 ratio shrunk toward the (days, quota) cohort, and the blended score.

    ``w = min(1, sims / shrink_sims)``; ``p = w * own + (1 - w) * cohort``; score = 0.6 p50 + 0.4 p75.
    With ``counted``, rows are first counted by ratio. Ratios have two decimals and a cap, so at most a few
    hundred counts per group reach the percentiles: the form for very large fact tables.
    """
    steps = F.array(F.lit(0.5), F.lit(0.75))
    groups = ["package", "sku", "days", "quota"]
    if counted:
        n = mf.groupBy(*groups, "ratio").agg(F.count(F.lit(1)).alias("_n"))
        sims = mf.groupBy(*groups).agg(F.count_distinct("sim_id").alias("sims"))
        own = join_null_safe(sims, n.groupBy(*groups).agg(F.percentile("ratio", steps, F.col("_n")).alias("own")), groups)
        cohort = n.groupBy("days", "quota").agg(F.percentile("ratio", steps, F.col("_n")).alias("coh"))
    else:
        own = mf.groupBy(*groups).agg(F.percentile("ratio", steps).alias("own"), F.count_distinct("sim_id").alias("sims"))
        cohort = mf.groupBy("days", "quota").agg(F.percentile("ratio", steps).alias("coh"))
    j = join_null_safe(own, cohort, ["days", "quota"]).select(
        "package", "sku", "days", "quota", "sims", "own", "coh"
    )
    w = F.least(F.lit(1.0), F.col("sims") / F.lit(float(shrink_sims)))
    p50 = w * F.col("own")[0] + (1 - w) * F.col("coh")[0]
    p75 = w * F.col("own")[1] + (1 - w) * F.col("coh")[1]
    return j.select(
        "package", "sku", "days", "quota", "sims", p50.alias("p50"), p75.alias("p75"),
        (0.6 * p50 + 0.4 * p75).alias("score"),
    )


def cohort_targets(scores: DataFrame) -> DataFrame:
    """Package scores with their cohort's median score, then only packages with a known destination."""
    med = scores.groupBy("days", "quota").agg(F.median("score").alias("cohort_median"))
    j = join_null_safe(scores, med, ["days", "quota"]).select(
        "package", "sku", "days", "quota", "sims", "score", "cohort_median"
    )
    return j.filter(~F.col("sku").contains("UNK"))


def _sku_dest(sku: Column) -> Column:
    return F.get(F.split(sku, "-"), 1)


def sku_grid(targets: DataFrame, destinations: DataFrame, quotas: Sequence[str] = config.GRID_QUOTAS,
             premium_quotas: Sequence[str] = config.PREMIUM_EXTRA_QUOTAS,
             days: Sequence[int] = config.GRID_DAYS,
             days_by_dest: Mapping[str, Sequence[int]] | None = None) -> DataFrame:
    """Every (dest, days, quota) the price book covers: observed destinations plus forced ones."""
    observed = targets.select(_sku_dest(F.col("sku")).alias("dest"))
    forced = destinations.filter(F.col("force_include")).select("dest")
    dests = observed.unionByName(forced).filter(F.col("dest").isNotNull()).distinct()
    base_q = F.array(*[F.lit(q) for q in quotas])
    prem_q = F.array(*[F.lit(q) for q in list(quotas) + list(premium_quotas)])
    q = F.when(F.col("dest").endswith("MAX"), prem_q).otherwise(base_q)
    d = F.array(*[F.lit(int(x)) for x in days])
    for code, lst in (days_by_dest or {}).items():
        d = F.when(F.col("dest") == code, F.array(*[F.lit(int(x)) for x in lst])).otherwise(d)
    g = dests.select("dest", F.explode(q).alias("quota"), d.alias("_days")).select(
        "dest", F.explode("_days").alias("days"), "quota"
    )
    return g.select(F.concat_ws("-", F.lit("GK"), "dest", F.col("days").cast("string"), "quota").alias("sku"),
                    "dest", "days", "quota")


def score_pools(targets: DataFrame, destinations: DataFrame) -> DataFrame:
    """Long-form pools: exact (per dest, days, quota: the greatest package name's score and sims),
    region (median per region, a multi-region product feeding each region) and global medians."""
    t = targets.withColumn("dest", _sku_dest(F.col("sku")))
    exact = t.groupBy("dest", "days", "quota").agg(
        F.max_by(F.struct("score", "sims"), F.col("package")).alias("b")
    ).select(F.lit("exact").alias("pool"), "dest", F.lit(None).cast("string").alias("region"), "days", "quota",
             F.col("b.score").alias("score"), F.col("b.sims").alias("sims"))
    regs = destinations.select(F.col("dest").alias("_d"), "regions", "region")
    tr = t.join(F.broadcast(regs), t["dest"] == regs["_d"], "left")
    tr = tr.select("days", "quota", "score",
                   F.explode(F.coalesce(F.col("regions"), F.array(F.col("region")))).alias("region"))
    region = tr.filter(F.col("region").isNotNull()).groupBy("region", "days", "quota").agg(
        F.median("score").alias("score")
    ).select(F.lit("region").alias("pool"), F.lit(None).cast("string").alias("dest"), "region", "days", "quota",
             "score", F.lit(None).cast("long").alias("sims"))
    glob = t.groupBy("days", "quota").agg(F.median("score").alias("score")).select(
        F.lit("global").alias("pool"), F.lit(None).cast("string").alias("dest"),
        F.lit(None).cast("string").alias("region"), "days", "quota", "score", F.lit(None).cast("long").alias("sims"))
    return exact.unionByName(region).unionByName(glob)


def _primary_region(df: DataFrame, destinations: DataFrame, dest_col: str, out: str) -> DataFrame:
    r = destinations.select(F.col("dest").alias("_rd"), F.col("region").alias(out))
    return df.join(F.broadcast(r), df[dest_col] == r["_rd"], "left").drop("_rd")


def nearest_duration(grid: DataFrame, targets: DataFrame, destinations: DataFrame,
                     max_days: int = config.NEAREST_MAX_DAYS) -> DataFrame:
    """Nearest join on days within a quota: per grid SKU, the known package closest in duration.

    Candidates share the quota; if any shares the SKU's primary region only those count. Best is the
    smallest distance, then fewer days, then the greatest package name; kept only within ``max_days``.
    """
    g = _primary_region(grid.select("sku", "dest", "days", "quota"), destinations, "dest", "region")
    c = targets.select(F.col("package").alias("c_package"), F.col("days").alias("c_days"),
                       F.col("quota").alias("c_quota"), F.col("score").alias("c_score"),
                       _sku_dest(F.col("sku")).alias("c_dest"))
    c = _primary_region(c, destinations, "c_dest", "c_region")
    # of packages alike in region, quota and days only the last by name can win; without this, every SKU meets all
    c = c.groupBy("c_region", "c_quota", "c_days").agg(
        F.max_by(F.struct("c_package", "c_score"), "c_package").alias("_last")).select(
        "c_region", "c_quota", "c_days", "_last.c_package", "_last.c_score")
    j = g.join(c, g["quota"] == c["c_quota"], "inner")
    same = F.coalesce(F.col("c_region") == F.col("region"), F.lit(False))
    j = j.withColumn("_same", same)
    any_same = j.groupBy("sku").agg(F.max("_same").alias("_any"))
    j = j.join(any_same, "sku").filter((~F.col("_any")) | F.col("_same")).filter(F.col("c_days").isNotNull())
    dist = F.abs(F.col("c_days") - F.col("days"))
    best = j.groupBy("sku").agg(
        F.max_by(F.struct(F.col("c_package"), F.col("c_score"), dist.alias("d")),
                 F.struct((-dist).alias("a"), (-F.col("c_days")).alias("b"), F.col("c_package"))).alias("n")
    ).filter(F.col("n.d") <= max_days)
    out = grid.select("sku").join(best, "sku", "left")
    return out.select("sku", F.col("n.c_package").alias("near_package"), F.col("n.c_score").alias("near_score"),
                      F.col("n.d").cast("int").alias("distance"))


def curve_score(days: Column, quota: Column, tiers: Mapping[str, float] = config.DAILY_TIERS_GB) -> Column:
    """Fallback utilisation by token and days."""
    d = days.cast("double")
    gb = F.try_element_at(_tier_map(tiers), quota)
    return (
        F.when(is_fixed_token(quota), F.least(F.lit(1.0), 0.6 + 10.0 / (d + 5.0)))
        .when(quota == "UNL", F.greatest(F.lit(0.3), 1.0 / F.sqrt(d)))
        .when(gb.isNotNull() & (gb < 1.0), F.greatest(F.lit(0.5), 0.9 - 0.012 * d))
        .when(gb.isNotNull(), F.greatest(F.lit(0.4), 0.9 - 0.02 * d))
        .otherwise(F.lit(0.5))
    )


#: The fallback curves by quota token, each a line in its own measure of the days.
CURVES = {"fixed": None, "unlimited": ["UNL"], "daily_small": ["500", "800"], "daily_large": ["1", "15", "2", "3", "5"]}


def _on_curve(df: DataFrame) -> DataFrame:
    """Rows whose ``quota`` and ``days`` lie on a fallback curve, with its name and ``x``, in which it is a line."""
    curve = F.when(F.col("quota").endswith("GB"), "fixed")
    for name, quotas in CURVES.items():
        curve = curve if quotas is None else curve.when(F.col("quota").isin(quotas), name)
    d = F.col("days").cast("double")
    x = F.when(F.col("curve") == "fixed", 1.0 / (d + 5.0)).when(F.col("curve") != "unlimited", d).when(d > 0, 1.0 / F.sqrt(d))
    return df.withColumn("curve", curve).withColumn("x", x).filter("curve is not null and x is not null")


def fit_curves(targets: DataFrame, later: DataFrame) -> DataFrame:
    """The fallback curves fitted to package scores by least squares, and how far they and the fixed ones lie from later usage.

    ``later`` holds facts with ``ratio``, ``days`` and ``quota``. A line needs packages of two different lengths.
    """
    line = F.count_distinct("x") > 1
    fits = _on_curve(targets).groupBy("curve").agg(
        F.count(F.lit(1)).alias("packages"), F.when(line, F.regr_intercept("score", "x")).alias("intercept"), F.when(line, F.regr_slope("score", "x")).alias("slope"))
    graded = _on_curve(later).join(F.broadcast(fits), "curve")  # four rows at most
    errors = graded.groupBy("curve").agg(
        F.count(F.lit(1)).alias("facts"), F.avg(F.abs(F.col("intercept") + F.col("slope") * F.col("x") - F.col("ratio"))).alias("mae_fitted"),
        F.avg(F.abs(curve_score(F.col("days"), F.col("quota")) - F.col("ratio"))).alias("mae_fixed"))
    return fits.join(errors, "curve", "left").fillna(0, ["facts"])


def impute_scores(grid: DataFrame, pools: DataFrame, nearest: DataFrame, destinations: DataFrame,
                  min_exact: int = config.MIN_SAMPLE_EXACT,
                  confidence: Mapping[str, float] = config.CONFIDENCE) -> DataFrame:
    """Score every grid SKU from the first available of EXACT, REGION, GLOBAL, NEAREST and CURVE."""
    g = _primary_region(grid, destinations, "dest", "region")
    ex = pools.filter(F.col("pool") == "exact").select("dest", "days", "quota", F.col("score").alias("s_exact"),
                                                       F.col("sims").alias("n_exact"))
    rg = pools.filter(F.col("pool") == "region").select("region", "days", "quota", F.col("score").alias("s_region"))
    gl = pools.filter(F.col("pool") == "global").select("days", "quota", F.col("score").alias("s_global"))
    j = (g.join(ex, ["dest", "days", "quota"], "left")
         .join(rg, ["region", "days", "quota"], "left")
         .join(gl, ["days", "quota"], "left")
         .join(nearest.select("sku", "near_score"), "sku", "left"))
    exact_ok = F.col("s_exact").isNotNull() & (F.col("n_exact") >= min_exact)
    source = (
        F.when(exact_ok, "EXACT")
        .when(F.col("s_region").isNotNull(), "REGION")
        .when(F.col("s_global").isNotNull(), "GLOBAL")
        .when(F.col("near_score").isNotNull(), "NEAREST")
        .otherwise("CURVE")
    )
    score = (
        F.when(exact_ok, F.col("s_exact"))
        .when(F.col("s_region").isNotNull(), F.col("s_region"))
        .when(F.col("s_global").isNotNull(), F.col("s_global"))
        .when(F.col("near_score").isNotNull(), F.col("near_score"))
        .otherwise(curve_score(F.col("days"), F.col("quota")))
    )
    conf = F.create_map(*[x for k, v in confidence.items() for x in (F.lit(k), F.lit(float(v)))])
    j = j.withColumn("source", source)
    return j.select(
        "sku", "dest", "days", "quota",
        round_half_even(score, 4).alias("score"),
        "source",
        F.element_at(conf, F.col("source")).alias("confidence"),
        F.when(F.col("source") == "EXACT", F.col("n_exact")).otherwise(F.lit(0)).cast("long").alias("sample"),
    )


def blend_prior(imputed: DataFrame, calibration: DataFrame,
                default_gb_per_day: float = config.DEFAULT_GB_PER_ACTIVE_DAY,
                daily_base: Mapping[str, float] = config.DAILY_PRIOR_BASE,
                tiers: Mapping[str, float] = config.DAILY_TIERS_GB) -> DataFrame:
    """Weighted mean of the imputed score and a feasibility prior; weight grows with evidence strength.

    Not clamped, so a score can exceed 1. Rounded to 4 places.
    """
    fixed_ref = calibration.filter(F.col("model_type") == "fixed").select(
        F.col("quota").alias("_fq"), F.col("gb_per_active_day").alias("_ref"))
    daily_act = calibration.filter(F.col("model_type") == "daily").select(
        F.col("quota").alias("_dq"), F.col("activity").alias("_dact"))
    unl_act = calibration.filter(F.col("model_type") == "unlimited").agg(
        F.min_by("activity", "quota").alias("_uact"))
    j = (imputed.join(F.broadcast(fixed_ref), imputed["quota"] == fixed_ref["_fq"], "left")
         .join(F.broadcast(daily_act), imputed["quota"] == daily_act["_dq"], "left")
         .crossJoin(F.broadcast(unl_act)))
    d = F.col("days").cast("double")
    q = F.col("quota")
    g = F.regexp_replace(q, "GB", "").try_cast("double")
    ref = F.coalesce(F.col("_ref"), F.lit(default_gb_per_day))
    fixed_prior = F.greatest(F.lit(0.25), F.least(F.greatest(F.lit(0.5), 0.85 - 0.008 * g), 0.8 * ref / (g / d)))
    base = F.try_element_at(F.create_map(*[x for k, v in daily_base.items() for x in (F.lit(k), F.lit(v))]), q)
    daily_prior = F.greatest(F.lit(0.2), base * F.coalesce(F.col("_dact"), F.lit(1.0)) - 0.008 * d)
    other_prior = F.greatest(F.lit(0.35), 0.75 * F.coalesce(F.col("_uact"), F.lit(1.0)) - 0.012 * d)
    fixed = is_fixed_token(q)
    daily = is_daily_token(q, tiers)
    prior = F.when(fixed, fixed_prior).when(daily, daily_prior).otherwise(other_prior)
    n = F.col("sample").cast("double")
    src = F.col("source")
    w_fixed = (F.when(src == "EXACT", F.least(F.lit(0.80), 0.55 + 0.25 * n / 500.0))
               .when(src == "REGION", 0.40).when(src == "GLOBAL", 0.25).when(src == "NEAREST", 0.15).otherwise(0.05))
    w_other = (F.when(src == "EXACT", F.least(F.lit(0.92), 0.65 + 0.27 * n / 500.0))
               .when(src == "REGION", 0.60).when(src == "GLOBAL", 0.45).when(src == "NEAREST", 0.30).otherwise(0.10))
    w = F.when(fixed, w_fixed).otherwise(w_other)
    j = j.withColumn("prior", prior).withColumn("weight", w)
    blended = F.col("weight") * F.col("score") + (1 - F.col("weight")) * F.col("prior")
    return j.select("sku", round_half_even(blended, 4).alias("score"), "prior", "weight")


def isotonic_fit(points: Column) -> Column:
    """Least-squares non-decreasing fit (equal weights) of a sorted array of ``struct(y, cum)``, where
    ``cum`` is the running sum of ``y``. Uses the min-max formula
    ``fit_i = max_{j<=i} min_{k>=i} mean(y_j..y_k)`` with ``mean = (cum_k - cum_j + y_j) / (k - j + 1)``.

    Cubic in the array length, evaluated inside the JVM; ladders here have at most a few dozen points.
    """
    n = F.size(points)

    def mean(jj, k):
        return (F.get(points, k)["cum"] - F.get(points, jj)["cum"] + F.get(points, jj)["y"]) / (k - jj + 1).cast(
            "double")

    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.array_max(F.transform(
            F.sequence(F.lit(0), i),
            lambda jj: F.array_min(F.transform(F.sequence(i, n - 1), lambda k: mean(jj, k))),
        )),
    )


def isotonic_scores(blended: DataFrame, grid: DataFrame) -> DataFrame:
    """Per (dest, quota), scores made monotone in days: rising for fixed quotas, falling otherwise.

    A falling fit is the rising fit of the negated scores. Running sums come from a window over the
    (small, bounded) ladder so the fit reads them instead of recomputing prefix sums.
    """
    j = grid.select("sku", "dest", "days", "quota").join(blended.select("sku", "score"), "sku")
    sign = F.when(is_fixed_token(F.col("quota")), F.lit(1.0)).otherwise(F.lit(-1.0))
    w = Window.partitionBy("dest", "quota").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("y", F.col("score") * sign).withColumn("cum", F.sum("y").over(w))
    per = j.groupBy("dest", "quota").agg(
        F.sort_array(F.collect_list(F.struct("days", "sku", "y", "cum"))).alias("pts"))
    # zip each point with its fitted value and explode once, so the fit is evaluated once per ladder
    per = per.withColumn("fit", isotonic_fit(F.col("pts")))
    z = per.select("dest", "quota", F.explode(F.arrays_zip("pts", "fit")).alias("z"))
    sign2 = F.when(is_fixed_token(F.col("quota")), F.lit(1.0)).otherwise(F.lit(-1.0))
    return z.select(F.col("z.pts.sku").alias("sku"), "dest", F.col("z.pts.days").alias("days"), "quota",
                    (F.col("z.fit") * sign2).alias("score"))
