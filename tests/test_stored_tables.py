"""Stored tables over several runs, rows without a SIM id, and reports on hand-worked rows. All rows are made up."""

import datetime as dt

import pytest

from roamledger.operators import incremental, model, reconcile, reports, usage

READING = "sim_id string, area string, usage_kb string, ts string, source_file string, row_no long"


def readings(spark, *rows):
    return spark.createDataFrame([(s, "901 Korvale", kb, ts, f, i) for i, (s, kb, ts, f) in enumerate(rows)], READING)


def test_facts_are_upserted_with_all_columns(spark):
    schema = "sim_id string, start_ts timestamp_ntz, package string, quota_mb long, usage_mb double, areas array<string>"
    day = dt.datetime(2025, 7, 1)
    keys, columns = ["sim_id", "start_ts", "package"], ["quota_mb", "usage_mb", "areas"]
    stored = spark.createDataFrame([("1", day, "p", 10, 5.0, ["a"]), ("2", day, "p", 10, 0.0, []), (None, day, "p", 10, 0.0, [])], schema)
    batch = spark.createDataFrame([("1", day, "p", 10, 9.0, ["b"]), ("2", day, "p", 10, 7.0, ["c"]), ("3", day, "p", 10, 1.0, ["d"]),
                                   (None, day, "p", 10, 2.0, ["e"])], schema)
    once = incremental.repair_upsert(stored, batch, keys, columns)
    want = {("1", 5.0, "a"), ("2", 7.0, "c"), ("3", 1.0, "d"), (None, 2.0, "e")}
    assert {(r.sim_id, r.usage_mb, r.areas[0]) for r in once.collect()} == want
    assert {(r.sim_id, r.usage_mb, r.areas[0]) for r in incremental.repair_upsert(once, batch, keys, columns).collect()} == want


def subscriptions(spark, *rows):
    at = lambda t: t and dt.datetime.fromisoformat(t)
    return spark.createDataFrame([(s, p, at(a), at(b), 5) for s, p, a, b in rows],
                                 "sim_id string, package string, start_ts timestamp_ntz, end_ts timestamp_ntz, span_days int")


@pytest.mark.parametrize("sim", ["1", "", None])
def test_blank_ids_are_trimmed_like_any_sim(spark, sim):
    rows = [("2025-07-01", "2025-07-05"), ("2025-07-04", "2025-07-04T10:00"), ("2025-07-04T09:00", None), ("2025-07-09", "2025-07-12"),
            ("2025-07-12", "2025-07-20")]
    got = usage.trim_overlaps(subscriptions(spark, *[(sim, "p", a, b) for a, b in rows]))
    assert got.columns == ["sim_id", "package", "start_ts", "end_ts", "span_days"]
    ends = [r.end_ts and r.end_ts.isoformat(timespec="minutes") for r in got.orderBy("start_ts").collect()]
    assert ends == ["2025-07-03T00:00", "2025-07-03T09:00", None, "2025-07-11T00:00", "2025-07-20T00:00"]


def test_one_fact_for_rows_that_differ_only_in_their_end(spark):
    got = usage.one_per_key(usage.trim_overlaps(subscriptions(
        spark, ("1", "p", "2025-07-01", "2025-07-05"), ("1", "p", "2025-07-01", "2025-07-08"), ("1", "q", "2025-07-20", None)))).collect()
    assert sorted((r.package, str(r.end_ts)) for r in got) == [("p", "2025-07-08 00:00:00"), ("q", "None")]


def test_visited_areas_as_a_map_have_no_limit(spark):
    rows = spark.range(6000).selectExpr("'g' grp", "'1' sim_id", "'p' package", "100L quota_mb", "concat('Area ', id) area", "'m' month", "2.0D usage_mb")
    got = usage.usage_pivot(rows.union(rows.limit(1))).collect()
    assert len(got) == 1 and len(got[0].areas) == 6000
    assert sorted((a.usage_mb, a.quota_share) for a in got[0].areas.values())[-1] == (4.0, 0.04)


def test_counted_scores_equal_exact_ones(spark):
    facts = spark.range(4000).selectExpr("concat('p', id % 7) package", "'s' sku", "if(id % 7 = 0, null, int(id % 3)) days", "'1' quota",
                                         "cast(id % 900 as string) sim_id", "round((id * 7919 % 301) / 100, 2) ratio")
    plain, counted = ({r.package + str(r.days): (r.sims, round(r.score, 9)) for r in model.package_scores(facts, counted=c).collect()}
                      for c in (False, True))
    assert plain == counted and len(plain) > 7


def test_month_totals_in_one_pass(spark):
    schema = "month string, price double, commission double, net double, cost_idr double, margin double, margin_class string"
    margins = spark.createDataFrame([("2025-Jul", 10.0, 1.0, 9.0, 4.0, 5.0, "good"), ("2025-Aug", 10.0, 1.0, 9.0, 12.0, -3.0, "loss"),
                                     (None, 2.0, 0.0, 2.0, 1.0, 1.0, "normal")], schema)
    routed = spark.createDataFrame([("i", "1", False, "NO_PRICE"), ("i", "1", False, "ACTIVE"), ("j", "1", False, "ZERO_COST"), ("k", "1", True, None)],
                                   "invoice string, sim_id string, accepted boolean, reason string")
    got = {r.month: r for r in reconcile.margin_by_month(margins, routed).collect()}
    assert set(got) == {"2025-Jul", "2025-Aug", None, "TOTAL"}
    assert (got["TOTAL"].rows, got["TOTAL"].margin, got["TOTAL"].margin_pct, got["TOTAL"].exceptions) == (3, 3.0, 0.15, 1)
    assert got["2025-Jul"].exceptions is None and got[None].rows == 1
    none = reconcile.margin_by_month(margins.where("false"), routed).collect()
    assert [(r.month, r.rows, r.exceptions) for r in none] == [("TOTAL", 0, 1)]


def test_heaviest_country_sums_its_networks(spark):
    area = spark.createDataFrame([("1", "a1", 4.0), ("1", "a2", 4.0), ("1", "b", 5.0), ("2", "c", 1.0)], "sim_id string, area string, usage_mb double")
    labels = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b", "B")], "area string, country string")
    assert {tuple(r) for r in reports.heaviest_country(area, labels).collect()} == {("1", "A"), ("2", "c")}


def test_coverage_counts_and_costs_without_a_sim_id(spark):
    day = dt.datetime(2025, 7, 1)
    facts = spark.createDataFrame([(None, day, None, None), ("1", day, None, None), ("2", day, 1.0, 7.0)],
                                  "sim_id string, start_ts timestamp_ntz, cost_cny double, cost_idr double")
    costs = spark.createDataFrame([(None, day, 0.0, 0.0), ("1", day, 2.0, 5.0)], facts.schema)
    filled = incremental.backfill_cost(facts, costs)
    assert {(r.sim_id, r.cost_idr) for r in filled.collect()} == {(None, 0.0), ("1", 5.0), ("2", 7.0)}
    assert incremental.cost_coverage(filled).first().asDict() == {"facts": 3, "costed": 2, "zero_cost": 1}
