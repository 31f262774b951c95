"""Basket rules from made-up orders: counts worked out by hand, and shops that have too few."""

from __future__ import annotations

import os

import pytest

from tallyframe.plans import baskets
from tallyframe.sources.tables import RAW_SCHEMAS


def _lines(spark, orders):
    width = len(RAW_SCHEMAS["order_lines"].fields)
    rows = [(order, 1, product, *(None,) * (width - 3)) for order, products in orders for product in products]
    return spark.createDataFrame(rows, RAW_SCHEMAS["order_lines"])


def _products(spark):
    width = len(RAW_SCHEMAS["products"].fields)
    names = {"p1": "tea", "p2": "cups", "p3": "tea", "p4": None, "p5": "éclair"}
    return spark.createDataFrame([(p, c, *(None,) * (width - 2)) for p, c in names.items()], RAW_SCHEMAS["products"])


def test_rules_count_each_order_once(spark, tmp_folder):
    orders = [(f"a{i}", ["p1", "p2", "p3", "p2"]) for i in range(6)] + [(f"b{i}", ["p1"]) for i in range(2)]
    orders += [("c", ["p2", "p5", "p4", "unknown", None]), ("d", ["p4"]), (None, ["p1", "p2"])]
    rules = baskets.commerce_basket_rules(_lines(spark, orders), _products(spark), os.path.join(tmp_folder, "b")).collect()
    found = {(tuple(r.antecedent), r.consequent): (r.n_baskets, r.confidence, r.lift) for r in rules}
    assert found == {
        (("tea",), "cups"): (6, pytest.approx(6 / 8), pytest.approx(6 / 8 / (7 / 9))),
        (("cups",), "tea"): (6, pytest.approx(6 / 7), pytest.approx(6 / 7 / (8 / 9))),
    }


@pytest.mark.parametrize("n", [0, 4])
def test_no_rules_from_fewer_than_five_orders(spark, tmp_folder, n):
    lines = _lines(spark, [(f"a{i}", ["p1", "p2"]) for i in range(n)])
    assert baskets.commerce_basket_rules(lines, _products(spark), os.path.join(tmp_folder, "b")).collect() == []
