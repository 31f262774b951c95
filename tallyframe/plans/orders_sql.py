"""DuckDB statements that state the results of the order-level analyses, over the raw tables as views."""

from tallyframe.plans.commerce_sql import REVENUE, VALID_SCORES_CTE

COMMERCE_COHORT_RETENTION_SQL = """
WITH o AS (
  SELECT c.subscriber_id AS s, date_trunc('month', o.order_purchase_timestamp) AS m
  FROM shop_orders o JOIN shop_customers c USING (customer_trx_id)
  WHERE c.subscriber_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT s, min(m) AS first FROM o GROUP BY s),
n AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY first)
SELECT CAST(year(first) AS INTEGER), CAST(month(first) AS INTEGER), CAST(datediff('month', first, m) AS INTEGER),
       count(DISTINCT s), any_value(cohort_size), count(DISTINCT s) / any_value(cohort_size)
FROM o JOIN f USING (s) JOIN n USING (first) GROUP BY first, m"""

COMMERCE_DELIVERY_DELAYS_SQL = """
SELECT l.seller_id, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS y, CAST(month(o.order_purchase_timestamp) AS INTEGER) AS m,
       count(*), avg(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1.0
                          WHEN o.order_estimated_delivery_date IS NOT NULL THEN 0.0 END),
       avg((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) / 86400e6)
FROM shop_orders o JOIN (SELECT DISTINCT order_id, seller_id FROM order_lines WHERE seller_id IS NOT NULL) l USING (order_id)
WHERE o.order_delivered_customer_date IS NOT NULL GROUP BY l.seller_id, y, m"""

COMMERCE_ORDER_FACTS_SQL = "WITH" + VALID_SCORES_CTE + f""",
l AS (SELECT order_id, count(*) AS n, CAST(sum({REVENUE}) AS DECIMAL(18,2)) AS amount FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
r AS (SELECT order_id, avg(score) AS score FROM (SELECT DISTINCT * FROM scored) GROUP BY order_id)
SELECT o.order_id, CAST(year(order_purchase_timestamp) AS INTEGER), CAST(month(order_purchase_timestamp) AS INTEGER),
       c.subscriber_id, upper(trim(c.customer_country)), o.order_status, coalesce(l.n, 0), l.amount, r.score,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6
FROM shop_orders o LEFT JOIN shop_customers c USING (customer_trx_id) LEFT JOIN l ON l.order_id = o.order_id
LEFT JOIN r ON r.order_id = o.order_id"""

COMMERCE_INTEGRITY_AUDIT_SQL = """
SELECT 'orders_without_customer', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_trx_id = o.customer_trx_id)) FROM shop_orders o
UNION ALL SELECT 'orders_without_lines', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)) FROM shop_orders o
UNION ALL SELECT 'delivered_before_purchase', count(*), count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp) FROM shop_orders
UNION ALL SELECT 'lines_without_order', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)) FROM order_lines l
UNION ALL SELECT 'lines_without_product', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)) FROM order_lines l
UNION ALL SELECT 'repeated_lines', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) FROM order_lines
UNION ALL SELECT 'reviews_without_order', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id)) FROM order_reviews r
UNION ALL SELECT 'repeated_reviews', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) FROM order_reviews"""

COMMERCE_SUBSCRIBER_SCORES_SQL = f"""
WITH l AS (SELECT order_id, sum({REVENUE}) AS amount FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
s AS (
  SELECT subscriber_id, max(order_purchase_timestamp) AS last_purchase, count(*) AS n_orders, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(18,2)) AS amount
  FROM shop_orders o JOIN shop_customers c USING (customer_trx_id) LEFT JOIN l ON l.order_id = o.order_id
  WHERE subscriber_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY subscriber_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER (), 1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ()
FROM s"""
