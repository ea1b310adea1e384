"""Item prices over time, against plain loops over a few made-up sales."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from brewledger.operators.prices import location_price_gaps, price_in_force, price_periods
from brewledger.plans.item_history import build_month, build_months
from brewledger.plans.publish import Publisher

COLUMNS = "transaction_id string, item string, location string, price_per_unit decimal(18,4), transaction_date date"


def sales(seed, n=400):
    random.seed(seed)
    start = dt.date(2024, 1, 20)
    return [
        (
            f"T{i:04}",
            random.choice(["Tea", "Tea", "Tea", " Tea ", "tea", "Élan", "", "  ", None]),
            random.choice(["Bar", "Bar ", "Patio", "Átrio", "", None]),
            random.choice([None, Decimal("1.5"), Decimal("2"), Decimal("2.25")]),
            random.choice([None] + [start + dt.timedelta(days=d) for d in range(45)]),
        )
        for i in range(n)
    ]


def usual(prices):
    return min(Counter(prices).items(), key=lambda p: (-p[1], p[0]))[0]


@pytest.fixture(scope="module", params=[1, 2])
def made(request, spark):
    rows = sales(request.param)
    random.shuffle(rows)
    named = [(k, i.strip(" "), (l or "").strip(" "), p, d) for k, i, l, p, d in rows if d and i and i.strip(" ")]
    return spark.createDataFrame(rows, COLUMNS), named


def test_price_in_force_is_the_last_one_charged(made):
    curated, named = made
    want, last = [], {}
    for key, item, _, price, day in sorted(named, key=lambda r: (r[4], r[0])):
        want.append((key, item, day, price, last.get(item)))
        last[item] = price if price is not None else last.get(item)
    assert sorted(map(tuple, price_in_force(curated).collect())) == sorted(want)


def test_sales_in_one_task_stay_few_as_the_table_grows(made):
    plan = price_in_force(made[0], rows=25_000_000)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [item_name" in plan and "], 100" in plan


def test_price_gaps_equal_a_comparison_day_by_day(made):
    curated, named = made
    charged = defaultdict(list)
    for _, item, place, price, day in named:
        if place and price is not None:
            charged[item, place, day].append(price)
    first, last = min(d for *_, d in charged), max(d for *_, d in charged)
    held, want = {}, {}
    for number in range((last - first).days + 1):
        day = first + dt.timedelta(days=number)
        for (item, place, when), found in charged.items():
            if when == day and held.get((item, place), [None])[0] != usual(found):
                held[item, place] = (usual(found), day)
        for item, a in held:
            for other, b in held:
                if item == other and a < b and held[item, a][0] != held[item, b][0]:
                    want.setdefault((item, a, b, held[item, a], held[item, b]), []).append(day)
    want = sorted((i, a, b, x[0], y[0], min(days), max(days)) for (i, a, b, x, y), days in want.items())
    assert sorted(map(tuple, location_price_gaps(price_periods(curated)).collect())) == want


def test_item_keys_last_and_prices_are_dated(made, spark, scratch):
    curated, named = made
    got = build_months(Publisher(spark, scratch), curated, "gold", "items_made", scratch + "/prices", again=1)
    monthly, keys, want = defaultdict(list), {}, [(-1, "Unknown Item", None, None, None)]
    for _, item, _, price, day in named:
        if price is not None:
            monthly[day.replace(day=1), item].append(price)
    open_versions = {}
    for month, item in sorted(monthly):
        price = usual(monthly[month, item])
        keys.setdefault(item, len(keys) + 1)
        if item in open_versions and open_versions[item][0] != price:
            old, since = open_versions.pop(item)
            want.append((keys[item], item, old, since, month))
        open_versions.setdefault(item, (price, month))
    want += [(keys[i], i, p, since, None) for i, (p, since) in open_versions.items()]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    spark.sql("DROP TABLE gold.items_made")


def test_price_change_closes_one_version_and_opens_the_next(spark, scratch):
    publisher = Publisher(spark, scratch)

    def build(month, *prices):
        rows = spark.createDataFrame([(i, Decimal(p)) for i, p in prices], "item_name string, price_per_unit decimal(18,4)")
        table = build_month(publisher, rows, dt.date(2024, month, 1), "gold", "items_small")
        return sorted((r.item_key, r.item_name, float(r.price_per_unit), r.valid_from.month, r.valid_to and r.valid_to.month)
                      for r in table.where("item_key > 0").collect())

    assert build(1, ("Mocha", "3")) == [(1, "Mocha", 3, 1, None)]
    second = [(1, "Mocha", 3, 1, 2), (1, "Mocha", 4, 2, None), (2, "Bun", 1, 2, None)]
    assert build(2, ("Mocha", "4"), ("Bun", "1")) == second
    assert build(2, ("Mocha", "4"), ("Bun", "1")) == second  # the same month again
    assert build(2, ("Mocha", "5")) == [(1, "Mocha", 3, 1, 2), (1, "Mocha", 5, 2, None), (2, "Bun", 1, 2, None)]  # with late sales
    spark.sql("DROP TABLE gold.items_small")
