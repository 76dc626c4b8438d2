"""Jobs on how customers travel, use their plans and buy again. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamledger.operators import behaviour, clean
from roamledger.plans.ledger import Ledger
from roamledger.sources.store import TableStore, new_run_dir


def trip_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SIM's trips with the countries in the order visited, to design regional plans."""
    led = Ledger(spark, data_dir)
    return behaviour.trips(led.usage, led.mcc)


def country_pair_reach(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None,
                       store_dir: str | None = None) -> DataFrame:
    """How many SIMs used data in both of two countries from month ``first`` to ``last`` (yyyy-MM; default: all).

    Monthly summaries replace the table ``visitors`` of the store; ``behaviour.pair_reach`` answers other spans from it.
    """
    led, store = Ledger(spark, data_dir), TableStore(spark, store_dir or new_run_dir(spark, "visitors"))
    readings = clean.clean_usage(led.t.usage_raw)  # readings sent again don't change who was where
    return behaviour.pair_reach(store.write("visitors", behaviour.monthly_visitors(readings, led.mcc)), first, last)


def utilisation_quantiles(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None,
                          store_dir: str | None = None) -> DataFrame:
    """Spread of plan utilisation and daily use for plans started from month ``first`` to ``last`` (yyyy-MM; default: all).

    Monthly summaries replace the table ``utilisation`` of the store; ``behaviour.utilisation_quantiles`` answers other
    spans from it.
    """
    store = TableStore(spark, store_dir or new_run_dir(spark, "utilisation"))
    sketches = behaviour.monthly_utilisation_sketches(Ledger(spark, data_dir).facts)
    return behaviour.utilisation_quantiles(store.write("utilisation", sketches), first, last)


def renewal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon SIMs buy their next plan, per plan length."""
    led = Ledger(spark, data_dir)
    return behaviour.renewal_curve(led.subscriptions, led.catalog)


def sim_area_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SIM and visited area: usage, roaming rate and the part of the SIM's real cost."""
    led = Ledger(spark, data_dir)
    return behaviour.sim_area_costs(led.sim_area, led.area_labels, led.rates, led.facts, led.cost)
