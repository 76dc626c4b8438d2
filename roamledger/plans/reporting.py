"""Report jobs: BI tables over costed facts, the cost-variance run, the SIM lookup, the report bundle
writer and the fact-table maintenance jobs. Each job takes (spark, data_dir)."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger import config
from roamledger.functions import strip_quote
from roamledger.operators import clean, dimensions, pricing, reconcile, reports, usage
from roamledger.operators.incremental import backfill_cost, cost_coverage, repair_upsert, revalue
from roamledger.plans.ledger import Ledger
from roamledger.sources.sinks import write_bundle
from roamledger.sources.store import TableStore, materialised, new_run_dir
from roamledger.sources.tables import Tables

AS_OF = "2026-03-01"

#: What the reports need to know of a subscription.
REPORT_COLUMNS = ["sim_id", "package", "start_ts", "end_ts", "usage_mb", "quota_mb", "cost_idr"]


class Reporting:
    """Lazily built report inputs over one ledger, fixed to one ``as_of`` date."""

    def __init__(self, ledger: Ledger, as_of=AS_OF):
        self.led = ledger
        self.as_of = as_of

    @cached_property
    def facts(self) -> DataFrame:
        # one row per subscription: materialised once, every report starts from it
        return materialised(self.led.plan_costs.select(*REPORT_COLUMNS))

    @cached_property
    def segmented(self) -> DataFrame:
        return reports.segment_facts(self.facts, self.led.catalog)

    @cached_property
    def sim_area(self) -> DataFrame:
        return materialised(usage.sim_area(self.led.by_area.filter("area is not null")))

    @cached_property
    def area_labels(self) -> DataFrame:
        # stored, so that Spark knows its size: while it is small, joining it moves no other rows
        return materialised(dimensions.area_labels(self.sim_area, self.led.mcc))

    @cached_property
    def allocated(self) -> DataFrame:
        return reports.allocate_cost(self.sim_area, self.facts)

    @cached_property
    def top_country(self) -> DataFrame:
        return reports.heaviest_country(self.sim_area, self.area_labels)

    @cached_property
    def orders(self) -> DataFrame:
        return clean.clean_orders(Tables(self.led.spark, self.led.data_dir).order_export)

    @cached_property
    def churn(self) -> DataFrame:
        return reports.churn_flags(self.segmented, self.as_of)

    @cached_property
    def by_country(self) -> DataFrame:
        return reports.usage_by_country(self.allocated, self.area_labels)

    def bi_tables(self) -> dict[str, Callable[[], DataFrame]]:
        """How each of the eleven tables of the BI export is built (country usage appears twice, as in the workbook).

        A table is built when called, since building stores what it starts from, and most need only some of that.
        """
        return {
            "executive_summary": lambda: reports.executive_summary(self.segmented, self.as_of),
            "usage_by_country": lambda: self.by_country,
            "duration_segment_report": lambda: reports.by_duration(self.segmented, self.top_country),
            "quota_tier_report": lambda: reports.by_quota_tier(self.segmented),
            "duration_quota_cube": lambda: reports.duration_quota_cube(self.segmented),
            "top_bottom_sims": lambda: reports.top_bottom(self.segmented, self.as_of),
            "country_detail": lambda: self.by_country,
            "package_profitability": lambda: reports.package_profitability(self.segmented, self.orders, self.top_country),
            "channel_performance": lambda: reports.channel_performance(
                self.segmented, self.orders, reconcile.commission_rates(self.led.spark)),
            "country_package_matrix": lambda: reports.country_package_matrix(self.segmented, self.sim_area, self.area_labels),
            "churn_flags": lambda: self.churn,
        }


def _rep(spark: SparkSession, data_dir: str) -> Reporting:
    return Reporting(Ledger(spark, data_dir))


def subscription_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each costed fact with duration segment, quota tier, usage percent and GB."""
    return _rep(spark, data_dir).segmented.drop("usage_mb", "quota_mb")


def area_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SIM's cost split over its visited areas by MB."""
    return _rep(spark, data_dir).allocated


def top_areas_per_sim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SIM's two heaviest areas as one text value."""
    led = Ledger(spark, data_dir)
    return reports.top_areas(led.sim_area, led.used_area_labels)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep(spark, data_dir).bi_tables()["executive_summary"]()


def usage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep(spark, data_dir).bi_tables()["usage_by_country"]()


def duration_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep(spark, data_dir).bi_tables()["duration_segment_report"]()


def quota_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep(spark, data_dir).bi_tables()["quota_tier_report"]()


def duration_quota_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep(spark, data_dir).bi_tables()["duration_quota_cube"]()


def top_bottom_sims(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep(spark, data_dir).bi_tables()["top_bottom_sims"]()


def package_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep(spark, data_dir).bi_tables()["package_profitability"]()


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep(spark, data_dir).bi_tables()["channel_performance"]()


def country_package_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep(spark, data_dir).bi_tables()["country_package_matrix"]()


def churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rep(spark, data_dir).churn


def churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_alerts(_rep(spark, data_dir).churn)


def sim_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of every SIM id named in the order export (a bulk lookup request)."""
    rep = _rep(spark, data_dir)
    led = rep.led
    ids = Tables(spark, data_dir).order_export.select(strip_quote("sim_id").alias("sim_id"))
    return reports.sim_profiles(ids, rep.facts, led.subscriptions, rep.sim_area)


def bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven BI tables and the alert totals as time-stamped folders; list what was written."""
    rep = _rep(spark, data_dir)
    for shared in ("orders", "top_country", "by_country"):  # two tables need each
        setattr(rep, shared, materialised(getattr(rep, shared)))
    tables = {name: build() for name, build in rep.bi_tables().items()} | {"alerts": reports.churn_alerts(rep.churn)}
    return write_bundle(spark, tables, new_run_dir(spark, "bi-export"), "export")


def report_bundle_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bundle of report tables (one absent entry is skipped) and list what was written."""
    rep = _rep(spark, data_dir)
    tables = {
        "executive_summary": reports.executive_summary(rep.segmented, rep.as_of),
        "quota_tier_report": reports.by_quota_tier(rep.segmented),
        "churn_alerts": reports.churn_alerts(rep.churn),
        "not_built": None,
    }
    return write_bundle(spark, tables, new_run_dir(spark, "report-bundle"), "bundle")


# ---------------------------------------------------------------- cost variance

class Variance:
    def __init__(self, ledger: Ledger, fx: float = config.VARIANCE_FX_IDR_PER_CNY):
        self.led = ledger
        self.fx = fx

    @cached_property
    def rows(self) -> DataFrame:
        led = self.led
        pkg = pricing.package_rates(led.area_usage, led.used_area_rates, led.rates)
        return reports.cost_variance(led.area_usage, led.facts, led.used_area_rates, pkg, led.catalog, self.fx)


def cost_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Variance(Ledger(spark, data_dir)).rows


def variance_by_package(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.variance_by_package(Variance(Ledger(spark, data_dir)).rows)


def variance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.variance_by_month(Variance(Ledger(spark, data_dir)).rows)


def variance_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cost-variance run: the detail and both summaries written as one bundle."""
    v = Variance(Ledger(spark, data_dir)).rows
    tables = {
        "cost_variance": v,
        "variance_by_package": reports.variance_by_package(v),
        "variance_by_month": reports.variance_by_month(v),
    }
    return write_bundle(spark, tables, new_run_dir(spark, "variance-report"), "report")


# ---------------------------------------------------------------- fact table maintenance

FACT_COLUMNS = ["sim_id", "start_ts", "package", "usage_mb", "quota_mb", "ratio", "cost_cny", "cost_idr"]
FACT_CUTOFF = "2026-01-01"


def _costed(led: Ledger) -> DataFrame:
    return led.facts_with_cost.select(*FACT_COLUMNS)


def fact_repair_upsert(spark: SparkSession, data_dir: str, cutoff: str = FACT_CUTOFF) -> DataFrame:
    """Store facts of subscriptions started before the cutoff, then upsert facts of all subscriptions."""
    led = Ledger(spark, data_dir)
    store = TableStore(spark, new_run_dir(spark, "fact-store"))
    batch = materialised(_costed(led))  # both upserts read it
    first = batch.filter(F.col("start_ts") < F.lit(cutoff).cast("date").cast("timestamp_ntz"))
    store.write("facts", repair_upsert(None, first))
    store.write("facts", repair_upsert(store.read("facts"), batch))
    return store.read("facts").select(*FACT_COLUMNS)


def cost_revalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored IDR costs recomputed from CNY where they disagree with the exchange rate."""
    return revalue(Ledger(spark, data_dir).cost)


def cost_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with freshly computed costs; coverage counts are ``cost_coverage`` of the result."""
    led = Ledger(spark, data_dir)
    facts = led.facts.withColumn("cost_cny", F.lit(None).cast("double")).withColumn(
        "cost_idr", F.lit(None).cast("double"))
    return backfill_cost(facts, led.cost).select(*FACT_COLUMNS)


def cost_backfill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many facts there are after a cost backfill, with and without a cost."""
    return cost_coverage(cost_backfill(spark, data_dir))
