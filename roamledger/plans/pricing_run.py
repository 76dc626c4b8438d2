"""The pricing flow: raw feeds -> facts -> SKU scores -> costs -> repaired prices -> price book.

Stages run in book order: list prices, duration smoothing, large-plan gap, margin floor (baseline
snapshot), daily tier gap, unlimited floor, ladder stacking, fixed over daily, equal-volume floor,
ladder stacking again, premium prices, duration smoothing again and the final guards. The table is
checkpointed where the next stage joins it with itself, so that no stage is computed twice.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamledger.operators import pricing, usage
from roamledger.operators.audit import price_changes
from roamledger.operators.consistent_prices import consistent_prices
from roamledger.plans.ledger import Ledger
from roamledger.plans.scoring import Scoring
from roamledger.sources.store import TableStore, checkpointed, materialised, new_run_dir
from roamledger.sources.tables import Tables

STAGES = [
    ("list_prices", None),
    ("duration_smoothing", pricing.smooth_by_duration),
    ("large_plan_gap", pricing.large_plan_gap),
    ("margin_floor", pricing.margin_floor),
    ("daily_tier_gap", pricing.daily_tier_gap),
    ("unlimited_floor", pricing.unlimited_floor),
    ("ladder_stacking", pricing.stack_ladders),
    ("fixed_over_daily", pricing.fixed_over_daily),
    ("equal_volume_floor", pricing.equal_volume_floor),
    ("ladder_restacking", pricing.stack_ladders),
    ("premium_prices", pricing.premium_prices),
    ("duration_resmoothing", pricing.smooth_by_duration),
    ("final_price_guards", pricing.final_guards),
]


#: Stages that look up prices in the table they change.
SELF_JOINS = {"unlimited_floor", "fixed_over_daily", "equal_volume_floor", "premium_prices"}


class PriceRun:
    def __init__(self, scoring: Scoring):
        self.s = scoring
        self.led = scoring.led
        self._stages: dict[str, DataFrame] = {}

    @cached_property
    def package_rates(self) -> DataFrame:
        return pricing.package_rates(self.led.area_usage, self.led.used_area_rates, self.led.rates)

    @cached_property
    def destination_rates(self) -> DataFrame:
        manual = Tables(self.led.spark, self.led.data_dir).manual_rate
        return checkpointed(pricing.destination_rates(self.package_rates, self.led.catalog, self.s.grid, manual))

    @cached_property
    def costs(self) -> DataFrame:
        return checkpointed(pricing.expected_cost(self.s.isotonic, self.destination_rates, self.s.grid))

    def stage(self, name: str) -> DataFrame:
        """The price table right after the named stage."""
        if name in self._stages:
            return self._stages[name]
        table = None
        following = [n for n, _ in STAGES[1:]] + [None]
        for (stage_name, fn), after in zip(STAGES, following):
            if stage_name in self._stages:
                table = self._stages[stage_name]
            else:
                if fn is None:
                    table = pricing.price_table(self.s.grid, self.costs, pricing.list_prices(self.costs))
                else:
                    table = fn(table)
                if stage_name == name or after in SELF_JOINS:
                    table = checkpointed(table)
                    self._stages[stage_name] = table
            if stage_name == name:
                return table
        raise KeyError(name)

    def steps(self) -> DataFrame:
        """Per SKU, its prices after each step, in order."""
        tables = [self.stage(name).select("sku", F.struct(F.lit(i).alias("step"), *pricing.PRICE_COLS).alias("price"))
                  for i, (name, _) in enumerate(STAGES)]
        return reduce(DataFrame.union, tables).groupBy("sku").agg(F.sort_array(F.collect_list("price")).alias("steps"))

    @cached_property
    def book(self) -> DataFrame:
        return pricing.price_book(self.stage("final_price_guards"), self.s.blended, self.s.imputed)


def _run(spark: SparkSession, data_dir: str) -> PriceRun:
    return PriceRun(Scoring(Ledger(spark, data_dir)))


def _prices(df: DataFrame) -> DataFrame:
    return df.select("sku", *pricing.PRICE_COLS)


def package_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage-weighted roaming rate per package."""
    return _run(spark, data_dir).package_rates


def destination_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roaming rate per grid destination with its source."""
    return _run(spark, data_dir).destination_rates


def expected_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected cost per grid SKU in CNY and IDR (flat, SIM, eSIM)."""
    return _run(spark, data_dir).costs


def list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-plus list prices."""
    return _prices(_run(spark, data_dir).stage("list_prices"))


def duration_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prices made non-decreasing in days with growth floors and caps."""
    return _prices(_run(spark, data_dir).stage("duration_smoothing"))


def large_plan_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices after the gap rule for fixed plans of 20 GB and more."""
    return _prices(_run(spark, data_dir).stage("large_plan_gap"))


def margin_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline snapshot and prices lifted to a 25% margin over cost."""
    return _run(spark, data_dir).stage("margin_floor").select(
        "sku", *pricing.PRICE_COLS, "base_flat", "base_sim", "base_esim")


def daily_tier_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prices(_run(spark, data_dir).stage("daily_tier_gap"))


def unlimited_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prices(_run(spark, data_dir).stage("unlimited_floor"))


def ladder_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prices(_run(spark, data_dir).stage("ladder_stacking"))


def fixed_over_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prices(_run(spark, data_dir).stage("fixed_over_daily"))


def equal_volume_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prices(_run(spark, data_dir).stage("equal_volume_floor"))


def premium_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prices(_run(spark, data_dir).stage("premium_prices"))


def final_price_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prices(_run(spark, data_dir).stage("final_price_guards"))


def price_book_build(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The 21-column price book, which replaces the table ``price_book`` of the store (default: a new one).

    Beside it, each run writes a price sheet: the book as one CSV file with a header, ordered for reading.
    """
    root = store_dir or new_run_dir(spark, "price-book")
    book = TableStore(spark, root).write("price_book", _run(spark, data_dir).book)
    # a grid of some ten thousand SKUs, whatever the usage: one file and one task are enough
    sheet = book.coalesce(1).sortWithinPartitions("dest", "plan_type", "days", "quota")
    sheet.write.mode("overwrite").option("header", True).csv(f"{root}/price_sheet")
    return book


#: The steps as reports name them; some run twice.
STEP_NAMES = [{"ladder_restacking": "ladder_stacking_2", "duration_resmoothing": "duration_smoothing_2"}.get(n, n) for n, _ in STAGES]


def _before_and_all(spark: SparkSession, data_dir: str, cutoff: str) -> tuple[Ledger, Ledger]:
    """Ledgers of the subscriptions started before the cutoff and of all, with usage attributed to both at once.

    Most intervals are the same in both; only a SIM's last one before the cutoff may end later without its successor.
    """
    early, full = Ledger(spark, data_dir), Ledger(spark, data_dir)
    early.subscriptions = full.subscriptions.where(F.col("start_ts") < F.lit(cutoff).cast("date").cast("timestamp_ntz"))
    rows = early.intervals.withColumn("early", F.lit(True)).union(full.intervals.withColumn("early", F.lit(False)))
    plans = rows.groupBy(*full.intervals.columns).agg(F.bool_or("early").alias("in_early"), F.bool_or(~F.col("early")).alias("in_full"))
    held = materialised(usage.usage_by_day(full.readings, plans, full.bucket_days, keep=["in_early", "in_full"]))
    early.by_day, full.by_day = (held.where(c).drop("in_early", "in_full") for c in ("in_early", "in_full"))
    return early, full


def price_book_diff(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01", store_dir: str | None = None) -> DataFrame:
    """What changed between the price book of subscriptions started before the cutoff and that of all, and which step did it.

    Both books and every SKU's price after each step are stored as versions that later runs keep.
    """
    store = TableStore(spark, store_dir or new_run_dir(spark, "price-versions"))
    numbers = []
    for led in _before_and_all(spark, data_dir, cutoff):
        run = PriceRun(Scoring(led))
        store.write("price_steps", run.steps())
        store.write("price_book", run.book)
        numbers.append(store.latest("price_steps"))
    return price_changes(*(store.version("price_steps", n) for n in numbers), STEP_NAMES)


def consistent_price_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest prices that keep all pricing rules at once, where the stepwise book lets later rules undo earlier ones."""
    return consistent_prices(_run(spark, data_dir).stage("list_prices"))


def pricing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole pricing run from raw usage and subscriptions to the published price book."""
    return _run(spark, data_dir).book


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows over the price book (one long table of named checks)."""
    from roamledger.operators.audit import price_audit as audit

    run = _run(spark, data_dir)
    book = run.book
    stages = {name: run.stage(name) for name, _ in STAGES}
    return audit(book, run.stage("final_price_guards"), run.destination_rates, stages)
