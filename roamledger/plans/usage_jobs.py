"""Jobs of the usage side: ingestion, attribution, facts, costs, dimensions and usage summaries.

Each job takes (spark, data_dir) where data_dir holds the feeds and reference tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger.operators import clean, dimensions, usage
from roamledger.operators.incremental import repair_upsert
from roamledger.plans.ingest import ingest_subscriptions, ingest_usage
from roamledger.plans.ledger import Ledger
from roamledger.sources.store import TableStore, new_run_dir
from roamledger.sources.tables import Tables


def usage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate every usage export into an empty usage store; return the stored table."""
    store = TableStore(spark, new_run_dir(spark, "usage-store"))
    return ingest_usage(store, Tables(spark, data_dir).usage_raw)


def subscription_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and deduplicate every subscription export into an empty store; return the stored table."""
    store = TableStore(spark, new_run_dir(spark, "subscription-store"))
    return ingest_subscriptions(store, Tables(spark, data_dir).subscription_raw)


def subscription_status_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned subscription with its class: expired (becomes a fact) or open."""
    subs = Ledger(spark, data_dir).subscriptions
    return clean.split_by_status(subs).select("sim_id", "package", "status", "start_ts", "end_ts", "is_expired")


def interval_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expired intervals cut so that each ends before the SIM's next one starts."""
    led = Ledger(spark, data_dir)
    return usage.trim_overlaps(led.expired).select("sim_id", "package", "start_ts", "end_ts", "span_days")


def usage_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (reading, containing interval) pair of the same SIM."""
    return Ledger(spark, data_dir).attributed.select(
        "sim_id", "package", "start_ts", "end_ts", "area", "ts", "usage_mb", "month"
    )


def area_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed MB per SIM, package, group, quota, area and start month."""
    return Ledger(spark, data_dir).area_usage.select(
        "sim_id", "package", "grp", "quota_mb", "area", "month", "usage_mb"
    )


def sim_area_rollup(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Attributed MB per SIM and area, which replaces the table ``sim_area`` of the store (default: a new one)."""
    store = TableStore(spark, store_dir or new_run_dir(spark, "sim-area"))
    return store.write("sim_area", Ledger(spark, data_dir).sim_area.select("sim_id", "area", "usage_mb"))


def subscription_usage_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per expired interval: MB, active days, areas, quota and capped usage ratio."""
    return Ledger(spark, data_dir).facts.drop("span_days")


def subscription_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per expired interval (sim_id, start_ts): roaming cost in CNY and IDR."""
    return Ledger(spark, data_dir).cost


FACT_DETAILS = ["end_ts", "fact_type", "grp", "month", "quota_mb", "usage_mb", "active_days", "areas", "ratio",
                "cost_cny", "cost_idr"]


def subscription_fact_build(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Costed facts, upserted into the table ``facts`` of the store (default: a new one).

    New subscriptions are added. Stored ones stay, unless they hold no usage or no quota: then they take the
    fresh values. Running it again with the same feeds changes nothing.
    """
    store = TableStore(spark, store_dir or new_run_dir(spark, "fact-store"))
    batch = Ledger(spark, data_dir).facts_with_cost.select("sim_id", "start_ts", "package", *FACT_DETAILS)
    return store.write("facts", repair_upsert(store.read("facts"), batch, ["sim_id", "start_ts", "package"], FACT_DETAILS))


def subscription_entitlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total data allowance in MB of every cleaned subscription."""
    subs = Ledger(spark, data_dir).subscriptions
    return dimensions.with_entitlement(subs).select("sim_id", "package", "start_ts", "span_days", "quota_mb")


def package_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, quota token, plan types, destination and SKU per distinct package name."""
    return Ledger(spark, data_dir).catalog.select(
        "package", "days", "quota", "fact_type", "model_type", "dest", "sku"
    )


def package_destination_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination code of each distinct package name (longest matching pattern)."""
    return Ledger(spark, data_dir).catalog.select("package", "dest")


def package_group_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report group, region and region group of each distinct package name."""
    return Ledger(spark, data_dir).catalog.select("package", "grp", "region", "region_group")


def unmapped_package_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription rows with no destination, counted by the name's leading label."""
    led = Ledger(spark, data_dir)
    return dimensions.unmapped_report(led.subscriptions, led.catalog)


def area_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """CNY per GB of each visited-area label."""
    return Ledger(spark, data_dir).area_rates


def area_label_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country name and network prefix of each visited-area label."""
    return Ledger(spark, data_dir).area_labels


def destination_pattern_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every destination's patterns, with the region group that reports give its group label."""
    return dimensions.pattern_lookup(Tables(spark, data_dir).destination_map)


def usage_pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscription plan, a map from each visited area to its MB and share of the quota."""
    return usage.usage_pivot(Ledger(spark, data_dir).area_usage)


def area_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct SIMs per group and area with their share of the group's SIMs."""
    return usage.area_reach(Ledger(spark, data_dir).area_usage)


def area_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area reach with approximate (HyperLogLog++) distinct counts."""
    return usage.area_reach_approx(Ledger(spark, data_dir).area_usage)


def area_reach_by_region(spark: SparkSession, data_dir: str, region_group: str = "ASIA") -> DataFrame:
    """Area reach of the groups of one region group (default ASIA)."""
    led = Ledger(spark, data_dir)
    return usage.reach_by_region(usage.area_reach(led.area_usage), led.destinations, region_group)


def utilisation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.utilisation_summary(Ledger(spark, data_dir).facts)


def monthly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.monthly_utilisation(Ledger(spark, data_dir).facts)


def base_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.base_factor(Ledger(spark, data_dir).facts)


def sku_canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw order SKUs and their canonical form under the order prefix rules."""
    raw = Tables(spark, data_dir).order_export.select(F.col("sku").alias("sku_raw")).filter(
        F.col("sku_raw").isNotNull()).distinct()
    return raw.select("sku_raw", clean.canonical_sku(F.col("sku_raw")).alias("sku"))


def sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts, plan type, size and one-hop alias SKU of each distinct canonical order SKU."""
    t = Tables(spark, data_dir)
    skus = t.order_export.select(clean.canonical_sku(F.col("sku")).alias("sku"))
    return dimensions.sku_catalog(skus, t.sku_alias)
