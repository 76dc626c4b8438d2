"""Each price rule on hand-worked ladders. R(x) drops to the lower 10,000 and adds 9,000."""

import pytest

TIERS = {"500MB": 0.5, "1": 1.0, "2": 2.0, "3": 3.0}


@pytest.fixture
def table(spark):
    """A working price table from (dest, days, quota, price) or (dest, days, quota, price, cost); all kinds alike."""
    def build(*plans):
        rows = []
        for dest, days, quota, price, *cost in plans:
            kind = "unlimited" if quota == "UNL" else "fixed" if quota.endswith("GB") else "daily"
            c = float(cost[0]) if cost else 1000.0
            rows.append((f"GK-{dest}-{days}-{quota}", dest, days, quota, kind, float(quota[:-2]) if kind == "fixed" else 0.0,
                         TIERS.get(quota, 0.0), quota in TIERS, 1.0, c, c, c, float(price), float(price), float(price)))
        return spark.createDataFrame(rows, "sku string, dest string, days int, quota string, plan_type string, size_gb double, "
                                     "tier_gb double, known_tier boolean, cost_cny double, cost_flat double, cost_sim double, "
                                     "cost_esim double, price_flat double, price_sim double, price_esim double")
    return build


def flat(df):
    return {r.sku[3:]: r.price_flat for r in df.collect()}


def test_the_whole_chain_keeps_every_rule(spark, data_dir):
    from roamledger.plans.pricing_run import price_book_build
    from roamledger.sources.store import new_run_dir

    root = new_run_dir(spark, "test-book")
    book = price_book_build(spark, data_dir, root).toPandas()
    again = price_book_build(spark, data_dir, root)
    assert again.exceptAll(spark.createDataFrame(book, again.schema)).count() == 0
    assert spark.read.option("header", True).csv(f"{root}/price_sheet").count() == len(book)
    assert (book.price_flat % 10000 == 9000).all()
    for _, ladder in book[book.plan_type == "unlimited"].sort_values("days").groupby("dest"):
        assert ladder.price_flat.is_monotonic_increasing
    assert (book.margin_flat >= 0).all()


def test_price_changes_name_the_step_that_made_them(spark):
    from roamledger.operators.audit import price_changes

    def book(**prices):
        rows = [(sku, [(i, float(p), 1.0, 1.0) for i, p in enumerate(steps)]) for sku, steps in prices.items()]
        return spark.createDataFrame(rows, "sku string, steps array<struct<step:int,price_flat:double,price_sim:double,price_esim:double>>")

    old, new = book(up=[10, 10, 10], down=[50, 60, 70], same=[5, 6, 7], gone=[1, 1, 1]), book(up=[20, 15, 40], down=[40, 50, 60], same=[6, 7, 7], fresh=[2, 2, 2])
    got = {(r.sku, r.status, r.change, r.stage) for r in price_changes(old, new, ["a", "b", "c"]).where("kind = 'flat'").collect()}
    assert got == {("up", "changed", 30.0, "c"), ("down", "changed", -10.0, "a"), ("gone", "removed", None, None), ("fresh", "added", None, None)}
    assert price_changes(old, old, ["a", "b", "c"]).count() == 0
