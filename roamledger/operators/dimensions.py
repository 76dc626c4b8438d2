"""Dimension building: each job runs over the distinct keys of a fact table and is joined back.

Free-text package names, SKUs and visited-area labels are parsed once per distinct value, never per
usage row. The destination map, MCC table and rate tables are fixed-size reference tables and are
broadcast. The distinct-name side grows with the data: Spark broadcasts it only while it is small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger import config
from roamledger.functions import strip_text, title_case

UNKNOWN = "UNK"
OTHER = "OTHER"

# Package-name grammar (applied to the upper-cased name unless noted).
RE_DAYS = r"(\d+)\s*Day"                       # case-sensitive, on the original name
RE_DAILY_GB = r"(\d+\.?\d*)\s*GB/DAYS?"
RE_DAILY_MB_TOKEN = r"(\d+)\s*MB/DAYS?"
RE_DAILY_MB_AMOUNT = r"(\d+\.?\d*)\s*MB/DAYS?"
RE_FIXED_GB_TOKEN = r"(\d+)\s*GB"
RE_FIXED_GB_AMOUNT = r"(\d+\.?\d*)\s*GB"
RE_BARE_MB = r"(\d+)\s*MB"
RE_DAILY_CAP = r"\d+\.?\d*\s*(GB|MB)/DAYS?"
RE_DAYS_LABEL = r"(?i)\d+\s*DAYS"


def _extract(c: Column, pattern: str, group: int = 1) -> Column:
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def package_days(package: Column) -> Column:
    """First integer followed by optional spaces and 'Day' (case-sensitive); null if none, or too large for an int."""
    return _extract(package, RE_DAYS).try_cast("int")


def quota_token(package: Column) -> Column:
    """Quota token: UNL, a daily tier ('500', '15' for 1.5 GB/day ...), '<n>GB', a bare MB number or UNK."""
    u = F.upper(package)
    daily_gb = F.regexp_replace(_extract(u, RE_DAILY_GB), r"\.", "")
    return (
        F.when(u.contains("PURE UNLIMITED"), F.lit("UNL"))
        .when(u.contains("UNLIMITED"), F.coalesce(daily_gb, _extract(u, RE_DAILY_MB_TOKEN), F.lit("UNL")))
        .otherwise(
            F.coalesce(F.concat(_extract(u, RE_FIXED_GB_TOKEN), F.lit("GB")), _extract(u, RE_BARE_MB), F.lit(UNKNOWN))
        )
    )


def fact_type(package: Column) -> Column:
    """Plan type used by facts: unlimited (PURE UNLIMITED), daily (other UNLIMITED) or fixed."""
    u = F.upper(package)
    return F.when(u.contains("PURE UNLIMITED"), "unlimited").when(u.contains("UNLIMITED"), "daily").otherwise("fixed")


def model_type(package: Column) -> Column:
    """Plan type used by the utilisation model: daily (UNLIMITED with a daily cap), unlimited, fixed or UNK."""
    u = F.upper(package)
    return (
        F.when(u.contains("UNLIMITED"), F.when(u.rlike(RE_DAILY_CAP), "daily").otherwise("unlimited"))
        .when(u.rlike(RE_FIXED_GB_TOKEN), "fixed")
        .otherwise(UNKNOWN)
    )


def entitlement_mb(package: Column, span_days: Column) -> Column:
    """Total MB allowed by a package over ``span_days`` days, rounded half to even to a whole MB."""
    u = F.upper(package)
    n = span_days.cast("double")
    gb_day = _extract(u, RE_DAILY_GB).cast("double")
    mb_day = _extract(u, RE_DAILY_MB_AMOUNT).cast("double")
    fixed_gb = _extract(u, RE_FIXED_GB_AMOUNT).cast("double")
    capped = (
        F.when(gb_day.isNotNull(), gb_day * 1024.0 * n)
        .when(mb_day.isNotNull(), mb_day * n)
        .when(u.contains("500MB"), 500.0 * n)
        .when(u.contains("800MB"), 800.0 * n)
        .when(u.contains("300MB"), 300.0 * n)
        .otherwise(10240.0 * n)
    )
    uncapped = F.when(fixed_gb.isNotNull(), fixed_gb * 1024.0).otherwise(F.lit(0.0))
    amount = F.when(u.contains("UNLIMITED") | u.contains("/DAYS"), capped).otherwise(uncapped)
    return F.when(span_days.isNull() | (span_days <= 0), F.lit(0)).otherwise(F.rint(amount)).cast("long")


def destination_patterns(destinations: DataFrame) -> DataFrame:
    """One row per (dest, pattern) with the destination's attributes (the map's patterns exploded)."""
    return destinations.select(
        "dest",
        F.explode("patterns").alias("pattern"),
        "grp",
        "region",
        "region_group",
        "position",
    ).withColumn("pattern", F.upper("pattern"))


def group_region_groups(destinations: DataFrame) -> DataFrame:
    """Upper-cased group label -> region group, the last by position on conflict."""
    return destinations.groupBy(F.upper("grp").alias("_upper")).agg(
        F.max(F.struct("position", "region_group")).region_group.alias("grp_region_group")
    )


def pattern_lookup(destinations: DataFrame) -> DataFrame:
    """One row per destination and pattern as the map lists it, with the region group of the pattern's group label."""
    patterns = destinations.select(
        "dest", F.explode(F.array_distinct("patterns")).alias("pattern"), "grp", "region", "region_group", "position")
    lookup = F.broadcast(group_region_groups(destinations))
    return patterns.join(lookup, F.upper("grp") == F.col("_upper"), "left").drop("_upper")


def tag_packages(packages: DataFrame, destinations: DataFrame) -> DataFrame:
    """Destination code, report group, region and region group for each distinct package name.

    One broadcast nested-loop join of the distinct names against the (fixed, small) pattern list,
    then one aggregate computes both winners:

    * dest: longest contained pattern, ties to the greatest pattern then code; names containing
      DATAMAX (spaces ignored) see only codes ending in MAX, other names never do; none gives UNK.
    * grp: longest contained pattern with no premium rule, ties to the lowest position; none gives
      the title-cased text before the first digit.
    """
    pats = destination_patterns(destinations)
    names = packages.select("package").filter(F.col("package").isNotNull()).distinct()
    upper = F.upper(F.col("package"))
    joined = names.join(F.broadcast(pats), upper.contains(F.col("pattern")), "left")
    datamax = F.regexp_replace(upper, " ", "").contains("DATAMAX")
    gate = F.col("dest").endswith("MAX") == datamax
    plen = F.length("pattern")
    best = joined.groupBy("package").agg(
        F.max(F.when(gate, F.struct(plen.alias("l"), F.col("pattern"), F.col("dest")))).alias("d"),
        F.max(F.struct(plen.alias("l"), (-F.col("position")).alias("p"), F.col("grp"))).alias("g"),
    )
    lead = strip_text(F.regexp_extract(upper, r"^[^0-9]+", 0))
    fallback_grp = title_case(F.when(lead != "", lead).otherwise(strip_text(upper)))
    tagged = best.select(
        "package",
        F.coalesce(F.col("d.dest"), F.lit(UNKNOWN)).alias("dest"),
        F.coalesce(F.col("g.grp"), fallback_grp).alias("grp"),
    )
    dims = destinations.select("dest", F.col("region").alias("_region"), F.col("region_group").alias("_rg"))
    return tagged.join(F.broadcast(dims), "dest", "left").select(
        "package",
        "dest",
        "grp",
        F.coalesce("_region", F.lit(OTHER)).alias("region"),
        F.coalesce("_rg", F.lit(OTHER)).alias("region_group"),
    )


def package_catalog(packages: DataFrame, destinations: DataFrame) -> DataFrame:
    """Days, quota token, plan types, destination, group and canonical SKU per distinct package name."""
    tags = tag_packages(packages, destinations)
    p = F.col("package")
    days = package_days(p)
    quota = quota_token(p)
    return tags.select(
        "package",
        days.alias("days"),
        quota.alias("quota"),
        fact_type(p).alias("fact_type"),
        model_type(p).alias("model_type"),
        "dest",
        F.concat_ws("-", F.lit("GK"), F.col("dest"), F.coalesce(days.cast("string"), F.lit("None")), quota).alias(
            "sku"
        ),
        "grp",
        "region",
        "region_group",
    )


def unmapped_report(subscriptions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Subscription rows whose package has no destination, counted by the label before '<n> DAYS'."""
    unk = catalog.filter(F.col("dest") == UNKNOWN).select("package")
    rows = subscriptions.select("package").join(unk, "package", "left_semi")
    label = strip_text(F.split(F.col("package"), RE_DAYS_LABEL, 2).getItem(0))
    return rows.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n"))


def with_entitlement(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.withColumn("quota_mb", entitlement_mb(F.col("package"), F.col("span_days")))


# ---------------------------------------------------------------- visited areas

def _median_rate(rates: DataFrame) -> DataFrame:
    return rates.agg(F.median("cny_per_gb").alias("median_rate"))


def area_rates(areas: DataFrame, mcc: DataFrame, rates: DataFrame) -> DataFrame:
    """CNY per GB for each distinct area label.

    The label's whole leading digit run is the network code; code -> country via the MCC table, else
    the label itself is the country. A missing or zero country rate takes the median of all rates.
    """
    labels = areas.select("area").filter(F.col("area").isNotNull()).distinct()
    return with_area_rates(labels, mcc, rates).select("area", "code", "country", "cny_per_gb")


def with_area_rates(rows: DataFrame, mcc: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows with the ``code``, ``country`` and ``cny_per_gb`` of their ``area``, by the rule of ``area_rates``.

    Only the fixed reference tables are joined, so rows stay where they are. A null area takes the median rate.
    """
    labels = rows.withColumn("code", F.regexp_extract("area", r"^[ \t\n\x0b\f\r]*(\d+)", 1))  # '' without a code
    codes = mcc.filter(F.col("mcc") != "").select(F.col("mcc").alias("code"), F.col("country").alias("_c"))
    labels = labels.join(F.broadcast(codes), "code", "left")
    labels = labels.withColumn("country", F.coalesce("_c", "area")).drop("_c")
    med = _median_rate(rates)
    out = labels.join(F.broadcast(rates.select("country", F.col("cny_per_gb").alias("_r"))), "country", "left")
    out = out.crossJoin(F.broadcast(med))
    rate = F.when(F.col("_r").isNull() | (F.col("_r") == 0), F.col("median_rate")).otherwise(F.col("_r"))
    return out.select(*rows.columns, F.when(F.col("code") != "", F.col("code")).alias("code"), "country", rate.alias("cny_per_gb"))


def fallback_rate(rates: DataFrame) -> DataFrame:
    """One-row table holding the median of all roaming rates (the rate of unpriced usage)."""
    return _median_rate(rates)


def area_labels(areas: DataFrame, mcc: DataFrame) -> DataFrame:
    """Country name and network prefix for report display of each distinct area label."""
    labels = areas.select("area").filter(F.col("area").isNotNull()).distinct()
    s = strip_text("area")
    spaced = s.rlike(r"^[0-9]+ ")
    three = F.when(~spaced & s.rlike(r"^[0-9]{3}"), F.substring(s, 1, 3))
    labels = labels.withColumn("_three", three)
    m = mcc.select(F.col("mcc").alias("_three"), F.col("country").alias("_mcc_country"))
    labels = labels.join(F.broadcast(m), "_three", "left")
    country = (
        F.when(spaced, strip_text(F.regexp_extract(s, r"^[0-9]+ (.*)$", 1)))
        .when(F.col("_three").isNotNull(), F.coalesce(F.col("_mcc_country"), s))
        .otherwise(s)
    )
    prefix = F.when(spaced, F.regexp_extract(s, r"^([0-9]+) ", 1)).when(
        F.col("_three").isNotNull(), F.col("_three")
    ).otherwise(F.lit(""))
    return labels.select("area", country.alias("country"), prefix.alias("prefix"))


# ---------------------------------------------------------------- SKUs

def sku_size_gb(quota: Column, tiers: Mapping[str, float] = config.DAILY_TIERS_GB,
                unlimited_gb: float = config.UNLIMITED_COST_GB) -> Column:
    """GB a quota token stands for when costing: UNL 10, '<n>GB' n, daily tiers by table, else the number."""
    tier_map = F.create_map(*[x for k, v in tiers.items() if k in ("500", "800", "15") for x in (F.lit(k), F.lit(v))])
    return (
        F.when(quota == "UNL", F.lit(unlimited_gb))
        .when(quota.endswith("GB"), F.regexp_replace(quota, "GB$", "").try_cast("double"))
        .otherwise(F.coalesce(F.try_element_at(tier_map, quota), quota.try_cast("double")))
    )


def price_plan_type(quota: Column) -> Column:
    """Plan type by SKU token: UNL is unlimited, a token containing GB is fixed, anything else daily."""
    return F.when(F.coalesce(quota == "UNL", F.lit(False)), "unlimited").when(
        F.coalesce(quota.contains("GB"), F.lit(False)), "fixed"
    ).otherwise("daily")


def sku_catalog(skus: DataFrame, aliases: DataFrame) -> DataFrame:
    """Split canonical SKUs into parts and add plan type, size in GB and the one-hop alias SKU."""
    d = skus.select("sku").filter(F.col("sku").isNotNull()).distinct()
    parts = F.split(F.col("sku"), "-", 4)
    full = F.size(parts) >= 4
    d = d.select(
        "sku",
        F.when(full, F.get(parts, 0)).alias("prefix"),
        F.when(full, F.get(parts, 1)).alias("dest"),
        F.when(full, F.get(parts, 2)).alias("days"),
        F.when(full, F.get(parts, 3)).alias("quota"),
    )
    a = aliases.select(F.col("dest").alias("_ad"), "alias_dest")
    d = d.join(F.broadcast(a), d["dest"] == a["_ad"], "left")
    alias = F.when(F.col("alias_dest").isNotNull(),
                   F.concat_ws("-", "prefix", "alias_dest", "days", "quota"))
    return d.select(
        "sku",
        "prefix",
        "dest",
        "days",
        "quota",
        price_plan_type(F.col("quota")).alias("plan_type"),
        sku_size_gb(F.col("quota")).alias("size_gb"),
        alias.alias("alias_sku"),
    )
