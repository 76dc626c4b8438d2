"""The shared chain from raw feeds to costed facts, built lazily once per data folder.

``Ledger(spark, data_dir)`` exposes every intermediate table of the usage side (clean usage,
subscriptions, intervals, package catalog, attribution, facts, costs, area rollups) as DataFrames built
on first use, so each job composes exactly the pieces it needs. Those that several pieces start from
(subscriptions, intervals, catalog, usage by day) are stored, so that no job computes them twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roamledger import config
from roamledger.operators import clean, dimensions, usage
from roamledger.sources.store import materialised
from roamledger.sources.tables import Tables


class Ledger:
    def __init__(self, spark: SparkSession, data_dir: str, bucket_days: int = 7,
                 fx: float = config.FX_IDR_PER_CNY):
        self.spark = spark
        self.data_dir = data_dir
        self.t = Tables(spark, data_dir)
        self.bucket_days = bucket_days
        self.fx = fx

    # ------------------------------------------------------------ reference tables
    @property
    def destinations(self) -> DataFrame:
        return self.t.destination_map

    @property
    def mcc(self) -> DataFrame:
        return self.t.mcc_map

    @property
    def rates(self) -> DataFrame:
        return self.t.roaming_rate

    @property
    def aliases(self) -> DataFrame:
        return self.t.sku_alias

    # ------------------------------------------------------------ usage side
    @cached_property
    def usage(self) -> DataFrame:
        return clean.dedup_usage(clean.clean_usage(self.t.usage_raw))

    @cached_property
    def readings(self) -> DataFrame:
        """The readings of ``usage``, without their file, laid out for attribution."""
        return usage.readings_by_sim(clean.clean_usage(self.t.usage_raw), self.bucket_days)

    @cached_property
    def subscriptions(self) -> DataFrame:
        return materialised(clean.distinct_subscriptions(self.t.subscription_raw))

    @cached_property
    def expired(self) -> DataFrame:
        return clean.expired(self.subscriptions)

    @cached_property
    def open_subscriptions(self) -> DataFrame:
        return clean.open_subscriptions(self.subscriptions)

    @cached_property
    def intervals(self) -> DataFrame:
        """Trimmed expired intervals with their entitlement (from the untrimmed span)."""
        trimmed = usage.one_per_key(usage.trim_overlaps(self.expired))
        return materialised(dimensions.with_entitlement(trimmed).select(
            "sim_id", "package", "start_ts", "end_ts", "span_days", "quota_mb"
        ))

    @cached_property
    def catalog(self) -> DataFrame:
        # stored, so that Spark knows its size: while it is small, joining it moves no other rows
        return materialised(dimensions.package_catalog(self.subscriptions.select("package"), self.destinations))

    @cached_property
    def attributed(self) -> DataFrame:
        return usage.attribute_usage(self.readings, self.intervals, self.bucket_days)

    @cached_property
    def by_day(self) -> DataFrame:
        """Usage on the dates of each subscription, within its first and last moment and outside."""
        return materialised(usage.usage_by_day(self.readings, self.intervals, self.bucket_days))

    @cached_property
    def daily(self) -> DataFrame:
        """Attributed MB per subscription, area and date."""
        return usage.attributed_daily(self.by_day)

    @cached_property
    def by_area(self) -> DataFrame:
        """Attributed MB per SIM, start of its plan and visited area, in several rows: smaller than ``by_day``.

        Jobs that need ``by_day`` as well set this to ``daily``, so that usage is attributed once.
        """
        return materialised(usage.usage_by_area(self.readings, self.intervals, self.bucket_days))

    @cached_property
    def plan_costs(self) -> DataFrame:
        """Use and cost of each subscription, without the days and areas of ``facts_with_cost``."""
        return usage.plan_costs(self.intervals, dimensions.with_area_rates(self.by_area, self.mcc, self.rates), self.fx)

    @cached_property
    def area_usage(self) -> DataFrame:
        return usage.area_usage(self.daily, self.catalog)

    @cached_property
    def sim_area(self) -> DataFrame:
        return usage.sim_area(self.daily.filter("area is not null"))

    @cached_property
    def area_rates(self) -> DataFrame:
        return dimensions.area_rates(clean.clean_usage(self.t.usage_raw), self.mcc, self.rates)

    @cached_property
    def area_labels(self) -> DataFrame:
        return dimensions.area_labels(clean.clean_usage(self.t.usage_raw), self.mcc)

    @cached_property
    def used_area_rates(self) -> DataFrame:
        """``area_rates`` of the areas that subscriptions used, stored for the same reason as ``catalog``."""
        return materialised(dimensions.area_rates(self.by_day, self.mcc, self.rates))

    @cached_property
    def used_area_labels(self) -> DataFrame:
        """``area_labels`` of the areas that subscriptions used, stored for the same reason as ``catalog``."""
        return materialised(dimensions.area_labels(self.by_day, self.mcc))

    @cached_property
    def facts(self) -> DataFrame:
        return usage.subscription_facts(self.intervals, self.daily, self.catalog)

    @cached_property
    def priced_usage(self) -> DataFrame:
        return dimensions.with_area_rates(self.daily, self.mcc, self.rates)

    @cached_property
    def cost(self) -> DataFrame:
        return usage.priced_usage_cost(self.intervals, self.priced_usage, self.fx)

    @cached_property
    def facts_with_cost(self) -> DataFrame:
        """Facts with cost_cny and cost_idr; facts without a SIM id have a cost as well (of 0)."""
        return usage.costed_facts(self.intervals, self.priced_usage, self.catalog, self.fx)
