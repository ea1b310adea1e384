"""Estimates stay within their stated bounds; plans keep the shape the design relies on."""

import math

from pyspark.sql import functions as F

from brewledger.functions import partitions
from brewledger.operators import approx
from brewledger.operators.star import dimension_members
from brewledger.plans import jobs
from brewledger.plans.warehouse import Warehouse
from brewledger.sources.tables import SalesSources


def warehouse(spark, folder):
    src = SalesSources(spark, folder)
    return Warehouse(src.landed_sales, src.sales_corrections)


def test_distinct_estimates_within_five_percent_and_exact_below_100(spark, small_dir):
    wh = warehouse(spark, small_dir)
    est = {(r.sales_date, r.is_unknown_date): r.est_transactions
           for r in approx.approx_daily_transactions(wh.fact_sales, wh.dim_date).collect()}
    exact = {(r.sales_date, r.is_unknown_date): r.transactions for r in wh.daily_sales.collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, small_dir):
    wh = warehouse(spark, small_dir)
    totals = {}
    for r in wh.fact_sales.filter(F.col("total_spent").isNotNull()).select("item_key", "total_spent").collect():
        totals.setdefault(r.item_key, []).append(float(r.total_spent))
    for r in approx.approx_ticket_quantiles(wh.fact_sales, wh.dim_item).collect():
        values = sorted(totals[r.item_key])
        assert r.totals == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_items_bounds(spark, small_dir):
    wh = warehouse(spark, small_dir)
    n = wh.fact_sales.count()
    exact = {r.item_key: r["count"] for r in wh.fact_sales.groupBy("item_key").count().collect()}
    got = {r.item_key: r.est_rows for r in approx.heavy_items(wh.fact_sales, wh.dim_item).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_lookups_are_broadcast_and_no_python_runs(spark, small_dir):
    plan = _plan(jobs.daily_sales_by_item(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    df = dimension_members(warehouse(spark, small_dir).curated_sales)
    text = df._jdf.queryExecution().executedPlan().toString()
    landed_scans = [line for line in text.splitlines() if "landed_sales.parquet" in line]
    assert landed_scans
    for scan in landed_scans:
        assert "quantity" not in scan.split("ReadSchema")[-1]


def test_partition_count_does_not_change_results(spark, small_dir):
    src = SalesSources(spark, small_dir)
    a = Warehouse(src.landed_sales, src.sales_corrections).daily_sales_by_item.collect()
    b = Warehouse(src.landed_sales.repartition(13), src.sales_corrections.repartition(3)).daily_sales_by_item.collect()
    assert a == b


def test_marts_agree_on_revenue(spark, small_dir):
    rows = jobs.mart_revenue_consistency(spark, small_dir).collect()
    for r in rows:
        assert r.daily_revenue == r.item_revenue == r.location_revenue == r.payment_revenue
        if r.daily_revenue != 0:
            for s in (r.item_share_sum, r.location_share_sum, r.payment_share_sum):
                assert abs(s - 1.0) < 1e-9


def test_distinct_counts_reuse_the_curation_shuffle(spark, small_dir):
    """Without broadcasts, the fact inherits the corrections join's partitioning by transaction_id,
    so the marts' distinct count adds no shuffle of fact rows."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    previous = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        plan = jobs.daily_sales_by_item(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    by_key = [e for e in exchanges if "hashpartitioning(transaction_id" in e]
    assert len(by_key) == 2
    assert not [e for e in exchanges if "transaction_id" in e and "sales_date" in e]


def test_correction_effect_matches_two_builds(spark, small_dir):
    src = SalesSources(spark, small_dir)
    with_fix = {(r.sales_date, r.is_unknown_date): (r.revenue, r.transactions)
                for r in Warehouse(src.landed_sales, src.sales_corrections).daily_sales.collect()}
    no_fix = {(r.sales_date, r.is_unknown_date): (r.revenue, r.transactions)
              for r in Warehouse(src.landed_sales, src.sales_corrections.filter("false")).daily_sales.collect()}
    got = {(r.sales_date, r.is_unknown_date): r for r in jobs.correction_effect_on_revenue(spark, small_dir).collect()}
    assert set(got) == set(with_fix) | set(no_fix)
    changed = 0
    for k, r in got.items():
        w, n = with_fix.get(k, (0, 0)), no_fix.get(k, (0, 0))
        assert (r.revenue_with, r.transactions_with, r.revenue_without, r.transactions_without) == (w[0], w[1], n[0], n[1])
        assert r.revenue_change == r.revenue_with - r.revenue_without
        changed += r.revenue_change != 0
    assert changed > 0


def test_unique_checks_group_a_bounded_number_of_keys_in_a_task(spark, small_dir, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    parts = math.ceil(SalesSources(spark, small_dir).landed_sales.count() / 100)
    plan = jobs.check_unique(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert parts > 8 and "RepartitionByExpression [transaction_id" in plan and f"], {parts}" in plan
