"""Baskets, frequent itemsets and rules against brute force and hand-computed cases."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from curbside.plans import baskets
from curbside.sources import tables


def _brute_force_itemsets(basket_rows, min_support):
    n = len(basket_rows)
    counts = Counter()
    for items in basket_rows:
        for k in range(1, len(items) + 1):
            for sub in itertools.combinations(sorted(items), k):
                counts[sub] += 1
    return {s: c / n for s, c in counts.items() if c / n >= min_support}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_itemsets_match_brute_force(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    b = baskets.baskets(tables.lines(spark, data_dir))
    rows = [tuple(r.items) for r in b.collect()]
    expected = _brute_force_itemsets(rows, 0.025)
    got = {tuple(r.items): (r.size, r.support) for r in baskets.frequent_itemsets(b, 0.025).collect()}
    assert set(got) == set(expected)
    assert any(len(s) >= 2 for s in got)
    for s, (size, sup) in got.items():
        assert size == len(s)
        assert sup == pytest.approx(expected[s])


def test_rules_hand_computed(spark):
    # Baskets {a,b,c}, {a,b}, {c}, {d} with a=1, b=2, c=3, d=4.
    b = spark.createDataFrame([(1, [1, 2, 3]), (2, [1, 2]), (3, [3]), (4, [4])], "order_id long, items array<long>")
    rules = baskets.association_rules(baskets.frequent_itemsets(b, 0.25), min_lift=0.0)
    got = {(tuple(r.antecedent), tuple(r.consequent)): r for r in rules.collect()}
    ab = got[((1,), (2,))]
    assert ab.support == pytest.approx(0.5)
    assert ab.confidence == pytest.approx(1.0)
    assert ab.lift == pytest.approx(2.0)
    assert ab.conviction is None
    a_bc = got[((1,), (2, 3))]
    assert a_bc.lift == pytest.approx(2.0)
    assert a_bc.leverage == pytest.approx(0.25 - 0.5 * 0.25)
    # Every split of every multi-item set appears once.
    assert len(got) == 2 * 3 + 6


def test_rules_lift_filter(spark, sf001):
    rules = baskets.basket_association_rules(spark, sf001)
    assert all(r.lift >= 14 for r in rules.collect())
    assert rules.count() > 0


def test_lines_of_large_tables_go_to_more_tasks(spark, tmp_path, monkeypatch):
    rows = [(k % 50, k % 25, k % 3, 1) for k in range(100)]
    lines = spark.createDataFrame(rows, "order_detail_id long, order_id long, menu_item_id long, quantity int")
    lines.write.parquet(f"{tmp_path}/order_detail.parquet")
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 100)
    by_order = tables.lines_by_order(spark, str(tmp_path))
    assert by_order.count() == lines.distinct().dropDuplicates(["order_detail_id"]).count()
    found = baskets.baskets(by_order)
    assert found.rdd.getNumPartitions() > 8
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1
    assert tables.spread(lines, str(tmp_path), "order_detail", "order_id").rdd.getNumPartitions() > 8
