"""Association rules against counting every subset of every order."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from termweave.operators.baskets import association_rules


def rules_by_counting(lines, min_support):
    orders = defaultdict(set)
    for order, product in lines:
        orders[order].add(product)
    held = Counter(
        subset for items in orders.values() for size in range(1, len(items) + 1) for subset in combinations(sorted(items), size)
    )
    rules = {}
    for items, count in held.items():
        if len(items) > 1 and count >= min_support * len(orders):
            for item in items:
                rest = tuple(i for i in items if i != item)
                confidence = count / held[rest]
                rules[rest, item] = (count, confidence, confidence / (held[(item,)] / len(orders)))
    return rules


@pytest.mark.parametrize("min_support", [Fraction(1, 1000), Fraction(3, 100), Fraction(1, 3)])
def test_rules_match_counting(spark, min_support):
    draw = random.Random(5)
    lines = [(order, int(draw.triangular(1, 12, 1))) for order in range(300) for _ in range(draw.randint(1, 6))]
    found = association_rules(spark.createDataFrame(lines, "order_id long, prod_id long"), min_support).collect()
    expected = rules_by_counting(lines, min_support)
    assert {(tuple(r.antecedent), r.consequent): r.n_orders for r in found} == {k: v[0] for k, v in expected.items()}
    assert len(found) == len(expected)
    lifts = {(tuple(r.antecedent), r.consequent): r.lift for r in found}
    for rule in found:
        _, confidence, lift = expected[tuple(rule.antecedent), rule.consequent]
        assert (rule.confidence, rule.lift) == pytest.approx((confidence, lift))
        if len(rule.antecedent) == 1:
            assert rule.lift == lifts[(rule.consequent,), rule.antecedent[0]]


def test_no_orders_give_no_rules(spark):
    assert association_rules(spark.createDataFrame([], "order_id long, prod_id long")).count() == 0
