"""Trips, country pairs, utilisation quantiles, renewals and area costs on hand-worked rows. All SIMs are made up."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from roamledger.operators import behaviour

TS = dt.datetime
USAGE = "sim_id string, area string, ts timestamp_ntz, usage_date date, usage_mb double"


@pytest.fixture(scope="module")
def mcc(spark):
    return spark.createDataFrame([("901", "Northland"), ("902", "Eastmarch"), ("903", "Zephyria")], "mcc string, country string")


def reading(sim, area, ts, mb=1.0):
    return sim, area, ts, ts.date(), mb


def test_a_trip_ends_when_the_gap_is_exceeded(spark, mcc):
    start = TS(2025, 8, 1, 22)
    at = lambda **gap: start + dt.timedelta(**gap)
    rows = [reading("1", "902 Eastmarch", start), reading("1", "90111", start, 2.0), reading("1", None, at(hours=3)), reading("1", "SEA", at(hours=75)),
            reading("1", "90155 X", at(hours=147)), reading("1", "903", at(hours=219, seconds=1), 0.0), reading("2", None, start), reading("", "901", start), reading(None, "901", start)]
    got = [tuple(r) for r in behaviour.trips(spark.createDataFrame(rows, USAGE), mcc).orderBy("sim_id", "trip_start").collect()]
    assert got == [("1", start, at(hours=147), 5, 6.0, ["Eastmarch", "Northland", "SEA"]), ("1", at(hours=219, seconds=1), at(hours=219, seconds=1), 1, 0.0, ["Zephyria"]),
                   ("2", start, start, 1, 1.0, [])]


def test_country_pairs_over_any_months(spark, mcc):
    rng, rows = random.Random(1), []
    for sim in range(3000):
        for month in (7, 8, 9):
            for code in ("901", "902", "903"):
                if rng.random() < {"901": 0.5, "902": 0.3, "903": 0.02}[code]:
                    rows += [reading(str(sim), f"{code} x", TS(2025, month, 5))] * 2
    usage = spark.createDataFrame(rows + [reading("", "901", TS(2025, 7, 1)), reading("7", "999", TS(2025, 7, 1))], USAGE)
    visitors = behaviour.monthly_visitors(usage, mcc)
    names = {"901": "Northland", "902": "Eastmarch", "903": "Zephyria"}
    for first, last, months in ((None, None, {7, 8, 9}), ("2025-08", "2025-09", {8, 9}), (None, "2025-07", {7})):
        sims = {names[c]: {r[0] for r in rows if r[1][:3] == c and r[2].month in months} for c in names}
        want = {(a, b): (len(sims[a]), len(sims[b]), len(sims[a] & sims[b])) for a, b in itertools.combinations(sorted(sims), 2)}
        got = {(r.country_a, r.country_b): (r.sims_a, r.sims_b, r.sims_both) for r in behaviour.pair_reach(visitors, first, last).collect()}
        assert got.keys() == want.keys()
        assert all(x == pytest.approx(y, rel=0.02, abs=2) for k in want for x, y in zip(got[k], want[k]))


def test_quantiles_over_any_months(spark):
    rng = random.Random(2)
    rows = [("daily", TS(2025, rng.choice([7, 8]), 3), rng.random() * 2048, 1024, rng.randrange(4)) for _ in range(5000)] + [("fixed", TS(2025, 7, 1), 5.0, 0, 1)]
    facts = spark.createDataFrame(rows, "fact_type string, start_ts timestamp_ntz, usage_mb double, quota_mb long, active_days int")
    sketches = behaviour.monthly_utilisation_sketches(facts)
    for first, months in ((None, {7, 8}), ("2025-08", {8})):
        chosen = [r for r in rows if r[3] and r[1].month in months]
        got = behaviour.utilisation_quantiles(sketches, first).collect()
        assert [r.p for r in got] == list(behaviour.QUANTILES) and {(r.fact_type, r.facts) for r in got} == {("daily", len(chosen))}
        for r in got:
            for value, all_values in ((r.usage_ratio, [x[2] / x[3] for x in chosen]), (r.gb_per_day, [x[2] / 1024 / max(x[4], 1) for x in chosen])):
                assert sum(v < value for v in all_values) / len(chosen) - 0.01 <= r.p <= sum(v <= value for v in all_values) / len(chosen) + 0.01


def test_plans_without_a_next_one_count_as_unfinished(spark):
    day = lambda d: TS(2025, 8, d)
    rows = [("1", day(1), "w"), ("1", day(3), "x"), ("2", day(1), "w"), ("2", day(6), "x"), ("3", day(5), "w"), ("3", day(5), "z"), ("", day(1), "w"), (None, day(1), "w"), ("4", day(20), "w")]
    subscriptions = spark.createDataFrame(rows, "sim_id string, start_ts timestamp_ntz, package string")
    catalog = spark.createDataFrame([("w", 7), ("x", None), ("z", 9)], "package string, days int")
    got = behaviour.renewal_curve(subscriptions, catalog, F.lit("2025-08-08").cast("timestamp_ntz")).orderBy("day").collect()
    assert [tuple(r)[:4] for r in got] == [(7, 2, 3, 1), (7, 5, 1, 1)]
    assert [r.renewed_share for r in got] == pytest.approx([1 / 3, 1.0])


def test_a_sims_cost_is_shared_out_over_its_areas(spark):
    areas = spark.createDataFrame([("1", "901 N", 300.0), ("1", "SEA", 100.0), ("2", "902 Z", 5.0), (None, "901 N", 5.0)], "sim_id string, area string, usage_mb double")
    labels = spark.createDataFrame([("901 N", "N", "901"), ("SEA", "SEA", ""), ("902 Z", "Z", "902")], "area string, country string, prefix string")
    rates = spark.createDataFrame([("N", 4.0), ("Z", 0.0), ("A", 6.0), ("B", 9.0)], "country string, cny_per_gb double")
    facts = spark.createDataFrame([("1", 250.0), ("1", 250.0), ("2", 0.0)], "sim_id string, usage_mb double")
    costs = spark.createDataFrame([("1", 10.0, 100.0), ("1", 0.0, 0.0), ("2", 5.0, 50.0)], "sim_id string, cost_cny double, cost_idr double")
    got = {r.area: tuple(r)[2:] for r in behaviour.sim_area_costs(areas, labels, rates, facts, costs).collect()}
    assert got == {"901 N": ("N", "901", 300.0, 4.0, 6.0, 60.0, 75.0), "SEA": ("SEA", "", 100.0, 6.0, 2.0, 20.0, 25.0), "902 Z": ("Z", "902", 5.0, 0.0, 0.0, 0.0, 100.0)}
