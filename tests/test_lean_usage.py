"""Jobs read, attribute and store only what they return. All rows are made up."""

from types import SimpleNamespace

from roamledger.operators import clean, usage
from roamledger.plans.margin import MarginRun
from roamledger.plans.reporting import Reporting


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]


def _subscriptions(spark):
    return spark.sql("""select '1' sim_id, 'A' package, s status, '2025-08-01 08:00:00' start_ts, e end_ts, f source_file, 1L row_no
        from values ('Expired', '2025-08-03 07:59:59', 'b'), ('Expired', '2025-08-03 07:59:59', 'a'), ('Open', null, 'a') as t(s, e, f)""")


def test_each_text_of_a_reading_is_parsed_once(spark):
    raw = spark.sql("""select concat("'", id) sim_id, 'x' area, kb usage_kb, ts, 'f' source_file from values
        (1, '2,048', '2025-08-01 08:00:00'), (2, '-1', '2025-08-01 08:00:00'), (3, '1', '2025-08-01'), (4, null, '2025-08-01 08:00:00')
        as t(id, kb, ts)""").localCheckpoint()
    readings = usage.readings_by_sim(clean.clean_usage(raw))
    assert [(r.sim_id, r.usage_mb) for r in readings.collect()] == [("1", 2.0)]
    assert _plan(readings).count("as timestamp_ntz") == 1


def test_repeated_subscriptions_are_dropped_without_sorting(spark):
    raw = _subscriptions(spark).localCheckpoint()
    found = clean.distinct_subscriptions(raw)
    assert sorted(map(str, found.collect())) == sorted(map(str, clean.clean_subscriptions(raw).drop("source_file").collect()))
    assert found.count() == 2 and "Sort" not in _plan(found)


def test_costs_from_usage_by_area_are_those_of_facts(spark):
    plans = usage.trim_overlaps(spark.sql("""select sim_id, package, timestamp_ntz'2025-08-01 08:00:00' start_ts,
        timestamp_ntz'2025-08-19 08:00:00' end_ts, 1024L quota_mb, 19 span_days
        from values ('1', 'A'), ('1', 'B'), ('2', 'A'), (null, 'A') as t(sim_id, package)""")).localCheckpoint()
    readings = usage.readings_by_sim(spark.sql("""select '1' sim_id, area, ts, to_date(ts) usage_date, 512d usage_mb from values
        ('x', timestamp_ntz'2025-08-01 07:00:00'), ('x', timestamp_ntz'2025-08-02 07:00:00'), ('x', timestamp_ntz'2025-08-03 07:00:00'),
        (null, timestamp_ntz'2025-08-12 09:00:00') as t(area, ts)""").localCheckpoint())
    by_area = usage.usage_by_area(readings, plans)
    assert sorted((str(r.area), r.usage_mb) for r in by_area.collect()) == [("None", 512.0), ("x", 1024.0)]
    assert "package" not in _plan(by_area).split("ShuffledHashJoin")[0] and "Sort" not in _plan(by_area)
    daily = usage.attributed_daily(usage.usage_by_day(readings, plans))
    catalog = spark.sql("select package, 'fixed' fact_type, 'G' grp from values ('A'), ('B') as t(package)")
    facts = usage.costed_facts(plans, daily.selectExpr("*", "4d cny_per_gb"), catalog)
    for grain in (by_area, daily):
        costs = usage.plan_costs(plans, grain.selectExpr("*", "4d cny_per_gb"))
        assert sorted(map(str, costs.collect())) == sorted(map(str, facts.select(costs.columns).collect()))


def test_usage_is_attributed_to_two_sets_of_intervals_at_once(spark):
    plans = spark.sql("""select '1' sim_id, 'A' package, timestamp_ntz'2025-08-01 08:00:00' start_ts, e end_ts, 1024L quota_mb, old, new
        from values (timestamp_ntz'2025-08-20 08:00:00', true, false), (timestamp_ntz'2025-08-04 08:00:00', false, true) as t(e, old, new)""")
    readings = spark.sql("""select '1' sim_id, 'x' area, ts, to_date(ts) usage_date, 1d usage_mb from values
        (timestamp_ntz'2025-08-02 10:00:00'), (timestamp_ntz'2025-08-06 10:00:00') as t(ts)""")
    held = usage.usage_by_day(usage.readings_by_sim(readings), plans, keep=["old", "new"])
    assert sorted((r.usage_date.day, r.old, r.new) for r in held.collect()) == [(2, False, True), (2, True, False), (6, True, False)]


def test_a_report_is_built_without_what_others_need(spark):
    report = Reporting(ledger=None)
    report.segmented = spark.sql("select '1' sim_id, 'Lite' tier, 10d usage_pct, 2048d cost_idr, 1024L quota_mb")
    assert [(r.tier, r.sims, r.cost_per_quota_gb) for r in report.bi_tables()["quota_tier_report"]().collect()] == [("Lite", 1, 2048.0)]


def test_a_margin_summary_is_built_without_usage_by_area(spark):
    run = MarginRun(SimpleNamespace(spark=spark, data_dir="none"))
    run.margins = spark.sql("""select 'i' invoice, '2025-Aug' month, 'GK-A' sku, 10d price, 1d commission, 9d net, 4d cost_idr,
        5d margin, 0.5d margin_pct, 'good' margin_class""")
    run.routed = spark.sql("select 'j' invoice, '2' sim_id, false accepted, 'NO_ORDER_DATA' reason")
    found = {r.month: (r.margin, r.exceptions) for r in run.summaries()["margin_by_month"]().collect()}
    assert found == {"2025-Aug": (5.0, None), "TOTAL": (5.0, 1)}
