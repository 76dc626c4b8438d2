"""Attribution moves the readings once. All rows are made up."""

import re

from roamledger.functions import strip_quote, strip_text
from roamledger.operators import reconcile, usage
from roamledger.sources.store import materialised


def test_repeats_are_dropped_and_readings_attributed_in_one_shuffle(spark):
    readings = spark.sql("""select sim_id, area, ts, to_date(ts) usage_date, mb usage_mb from values
        ('1', 'x', timestamp_ntz'2025-08-02 10:00:00', 5d), ('1', 'x', timestamp_ntz'2025-08-02 10:00:00', 7d),
        ('1', null, timestamp_ntz'2025-08-03 10:00:00', 1d), ('1', null, timestamp_ntz'2025-08-03 10:00:00', 1d),
        (null, 'x', timestamp_ntz'2025-08-02 10:00:00', 9d) as t(sim_id, area, ts, mb)""").localCheckpoint()
    plans = spark.sql("""select '1' sim_id, 'A' package, timestamp_ntz'2025-08-01 00:00:00' start_ts,
        timestamp_ntz'2025-08-20 00:00:00' end_ts""").localCheckpoint()
    used = usage.attribute_usage(usage.readings_by_sim(readings), plans.hint("merge"))
    assert sorted(r.usage_mb for r in used.collect()) == [1.0, 7.0]
    plan = used._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2  # the readings and the plans
    assert "SortAggregate" not in plan


def test_usage_is_summed_by_day_where_it_was_attributed(spark):
    readings = spark.sql("""select '1' sim_id, area, ts, to_date(ts) usage_date, mb usage_mb from values
        ('x', timestamp_ntz'2025-08-01 07:00:00', 2d), ('x', timestamp_ntz'2025-08-01 09:00:00', 3d),
        ('x', timestamp_ntz'2025-08-01 10:00:00', 4d), ('y', timestamp_ntz'2025-08-20 10:00:00', 5d),
        ('y', timestamp_ntz'2025-08-21 10:00:00', 6d) as t(area, ts, mb)""").localCheckpoint()
    plans = spark.sql("""select '1' sim_id, 'A' package, timestamp_ntz'2025-08-01 08:00:00' start_ts,
        timestamp_ntz'2025-08-20 08:00:00' end_ts, 1024L quota_mb""").localCheckpoint()
    by_day = usage.usage_by_day(usage.readings_by_sim(readings), plans.hint("merge"))
    assert sorted((r.area, r.usage_mb, r.outside_mb) for r in by_day.collect()) == [("x", 7.0, 2.0), ("y", None, 5.0)]
    assert [(r.area, r.usage_mb, r.month) for r in usage.attributed_daily(by_day).collect()] == [("x", 7.0, "2025-Aug")]
    plan = by_day._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2  # the readings and the plans


def test_facts_get_their_cost_in_the_same_pass(spark):
    plans = usage.trim_overlaps(spark.sql("""select sim_id, package, timestamp_ntz'2025-08-01 08:00:00' start_ts,
        timestamp_ntz'2025-08-09 08:00:00' end_ts, 1024L quota_mb, 9 span_days
        from values ('1', 'A'), ('1', 'B'), ('2', 'A'), (null, 'A') as t(sim_id, package)""")).localCheckpoint()
    readings = spark.sql("""select '1' sim_id, area, ts, to_date(ts) usage_date, 512d usage_mb from values
        ('x', timestamp_ntz'2025-08-02 07:00:00'), ('y', timestamp_ntz'2025-08-02 09:00:00') as t(area, ts)""")
    daily = usage.attributed_daily(usage.usage_by_day(usage.readings_by_sim(readings), plans)).localCheckpoint()
    catalog = spark.sql("select package, 'fixed' fact_type, 'G' grp from values ('A'), ('B') as t(package)")
    facts = usage.costed_facts(plans, daily.selectExpr("*", "4d cny_per_gb"), catalog, fx=2000.0)
    got = {(r.sim_id, r.package): (r.usage_mb, r.active_days, r.areas, r.cost_cny, r.cost_idr) for r in facts.collect()}
    assert got == {("1", "A"): (0.0, 0, [], 4.0, 8000.0), ("1", "B"): (1024.0, 1, ["x", "y"], 4.0, 8000.0),
                   ("2", "A"): (0.0, 0, [], 0.0, 0.0), (None, "A"): (0.0, 0, [], 0.0, 0.0)}
    assert sorted(facts.drop("cost_cny", "cost_idr").collect(), key=str) == sorted(
        usage.subscription_facts(plans, daily, catalog).collect(), key=str)
    plan = facts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("collect_set(area") and len(re.findall(r"partial_sum", plan)) == 2  # one pass for use and cost


def test_stored_tables_are_read_by_column(spark):
    stored = materialised(spark.sql("select 1 a, 'text' b, cast(null as timestamp_ntz) c"))
    assert [tuple(r) for r in stored.collect()] == [(1, "text", None)]
    assert "ReadSchema: struct<a:int>" in stored.select("a")._jdf.queryExecution().executedPlan().toString()


def _steps(df):
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]


def test_readings_are_attributed_without_sorting(spark):
    plans = spark.sql("""select '1' sim_id, 'A' package, timestamp_ntz'2025-08-01 08:00:00' start_ts,
        timestamp_ntz'2025-08-20 08:00:00' end_ts, 1024L quota_mb""").localCheckpoint()
    readings = plans.selectExpr("sim_id", "'x' area", "start_ts ts", "date'2025-08-01' usage_date", "2d usage_mb").localCheckpoint()
    by_day = usage.usage_by_day(usage.readings_by_sim(readings), plans)
    assert [(r.usage_mb, r.outside_mb) for r in by_day.collect()] == [(2.0, None)]
    assert "Sort" not in _steps(by_day)


def test_usage_and_cost_are_summed_without_sorting(spark):
    plans = spark.sql("""select '1' sim_id, 'A' package, timestamp_ntz'2025-08-01 08:00:00' start_ts,
        timestamp_ntz'2025-08-09 08:00:00' end_ts, 1024L quota_mb, 9 span_days""").localCheckpoint()
    priced = plans.selectExpr("*", "'x' area", "date'2025-08-02' usage_date", "512d usage_mb", "4d cny_per_gb").localCheckpoint()
    catalog = spark.sql("select 'A' package, 'fixed' fact_type, 'G' grp").localCheckpoint()
    facts = usage.costed_facts(plans, priced, catalog).select("sim_id", "package", "usage_mb", "cost_cny")
    assert [tuple(r) for r in facts.collect()] == [("1", "A", 512.0, 2.0)]
    assert "SortAggregate" not in _steps(facts) and "ObjectHashAggregate" not in _steps(facts)


def test_active_days_of_long_plans_are_counted_without_collecting_dates(spark):
    plans = spark.sql("""select '1' sim_id, 'A' package, timestamp_ntz'2025-01-01 08:00:00' start_ts,
        timestamp_ntz'2025-12-31 08:00:00' end_ts, 1024L quota_mb, 365 span_days""").localCheckpoint()
    daily = plans.selectExpr("*", "explode(sequence(date'2025-01-01', date'2025-12-31', interval 3 days)) usage_date").selectExpr(
        "*", "explode(array('y', 'x')) area", "1d usage_mb").localCheckpoint()
    catalog = spark.sql("select 'A' package, 'fixed' fact_type, 'G' grp").localCheckpoint()
    facts = usage.subscription_facts(plans, daily, catalog)
    assert [(r.active_days, r.areas, r.usage_mb) for r in facts.collect()] == [(122, ["x", "y"], 244.0)]
    assert "ObjectHashAggregate" not in _steps(facts.select("sim_id", "active_days"))


def test_shares_of_areas_are_found_in_one_pass(spark):
    mb = spark.sql("""select '1' sim_id, 'A' package, area, mb usage_mb from values ('x', 3d), ('y', 1d) as t(area, mb)""").localCheckpoint()
    rates = spark.sql("select 'x' area, 1024d cny_per_gb").localCheckpoint()
    shares = reconcile.area_shares(mb, rates)
    assert sorted((r.area, r.cost_cny, r.share) for r in shares.collect()) == [("x", 3.0, 75.0), ("y", None, 25.0)]
    assert len(re.findall(r"\w+Join", _steps(shares))) == 1  # the rates only


def test_text_is_trimmed_without_patterns(spark):
    rows = spark.sql("select decode(unhex('090A0B0C0D20'), 'utf-8') s").selectExpr("concat(s, \"''a' b\", s) t", "s blank")
    rows = rows.select(strip_text("t").alias("text"), strip_quote("t").alias("id"), strip_text("blank").alias("none"))
    assert [tuple(r) for r in rows.collect()] == [("''a' b", "a' b", "")]
    assert "regexp" not in _steps(rows)
