"""Revenue forecasts: actual months equal the plain sums, and errors stay below those of the last month repeated."""

from __future__ import annotations

import pytest

from tallyframe.plans import forecast
from tallyframe.sources.tables import read_tables
from tallyframe.workspace import scratch_dir
from tests.conftest import data_dir
from tests.helpers import duckdb_rows

MONTHLY_SQL = """
SELECT product_category_name, 12 * year(order_purchase_timestamp) + month(order_purchase_timestamp) - 1 AS m,
       sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS revenue
FROM order_lines JOIN shop_orders USING (order_id) JOIN products USING (product_id)
WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL HAVING revenue IS NOT NULL"""


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecasts_beat_repeating_the_last_month(spark, tables):
    root = data_dir(tables)
    sales = {(c, m): float(r) for c, m, r in duckdb_rows(root, MONTHLY_SQL)}
    latest = duckdb_rows(root, "SELECT max(12 * year(order_purchase_timestamp) + month(order_purchase_timestamp) - 1) FROM shop_orders")[0][0]
    rows = forecast.commerce_revenue_forecast_from_tables(spark, root).collect()
    found = {(r.product_category_name, 12 * r.order_year + r.order_month - 1): r for r in rows}
    assert len(rows) == len(found) and set(found) == {(c, latest + i) for c, _ in sales for i in range(-2, 4)}
    ours = naive = 0.0
    for (category, month), row in found.items():
        assert row.forecast >= 0
        if month > latest:
            assert row.revenue is None
            continue
        actual = sales.get((category, month), 0.0)
        assert float(row.revenue) == pytest.approx(actual)
        ours += abs(row.forecast - actual)
        naive += abs(sales.get((category, latest - 3), 0.0) - actual)
    assert ours <= naive


def test_no_orders(spark):
    tables = read_tables(spark, data_dir("sf0.001"), "shop_orders", "order_lines", "products")
    work = f"{scratch_dir(spark, 'no-orders')}/sums"
    assert forecast.commerce_revenue_forecast(*(t.limit(0) for t in tables), work).collect() == []
