"""DuckDB statements that state the results of the commerce analyses, over the raw tables as views."""

_TRIM = r"regexp_replace(review_score, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

VALID_SCORES_CTE = f"""
scored AS (
  SELECT *, CASE WHEN regexp_full_match({_TRIM}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                  AND TRY_CAST({_TRIM} AS DOUBLE) BETWEEN 1 AND 5
             THEN TRY_CAST({_TRIM} AS DOUBLE) END AS score
  FROM order_reviews
)"""

REVENUE = "(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)))"

COMMERCE_ENTITY_COUNTS_SQL = """
SELECT (SELECT count(DISTINCT order_id) FROM shop_orders) AS total_orders,
       (SELECT count(DISTINCT subscriber_id) FROM shop_customers) AS total_customers,
       (SELECT count(DISTINCT seller_id) FROM order_lines) AS total_sellers"""

COMMERCE_ORDERS_BY_COUNTRY_SQL = """
SELECT row_number() OVER (ORDER BY count(o.order_id) DESC, c.customer_country ASC NULLS LAST) AS position,
       c.customer_country, count(o.order_id) AS total_orders
FROM shop_orders o JOIN shop_customers c USING (customer_trx_id)
GROUP BY c.customer_country"""

COMMERCE_ORDERS_BY_COUNTRY_MONTH_SQL = """
SELECT c.customer_country, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS order_month, count(o.order_id) AS total_orders
FROM shop_orders o JOIN shop_customers c USING (customer_trx_id)
GROUP BY ALL"""

COMMERCE_ORDERS_BY_MONTH_SQL = """
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month, count(order_id) AS total_orders
FROM shop_orders GROUP BY ALL ORDER BY order_year ASC NULLS LAST, order_month DESC NULLS LAST"""

COMMERCE_SUBSCRIBER_ORDERS_SQL = """
SELECT c.subscriber_id, count(DISTINCT o.order_id) AS n_orders, min(o.order_purchase_timestamp) AS first_purchase
FROM shop_orders o JOIN shop_customers c USING (customer_trx_id)
WHERE c.subscriber_id IS NOT NULL GROUP BY c.subscriber_id"""

COMMERCE_REVIEW_SCORES_CLEAN_SQL = "WITH" + VALID_SCORES_CTE + """
SELECT review_id, order_id, score,
       CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS created
FROM scored WHERE score IS NOT NULL"""

COMMERCE_REVIEW_MEAN_SQL = "WITH" + VALID_SCORES_CTE + """
SELECT CAST(round(CAST(CAST(avg(score) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_score FROM scored"""

COMMERCE_REVIEW_DISTRIBUTION_SQL = "WITH" + VALID_SCORES_CTE + """
SELECT score AS review_score, count(review_id) AS total_reviews FROM scored
WHERE score IS NOT NULL GROUP BY score ORDER BY score"""

COMMERCE_REVIEW_SCORE_BY_CATEGORY_SQL = "WITH" + VALID_SCORES_CTE + """
SELECT p.product_category_name, avg(s.score) AS avg_score, count(*) AS n_pairs
FROM scored s JOIN order_lines l ON l.order_id = s.order_id JOIN products p ON p.product_id = l.product_id
WHERE s.score IS NOT NULL GROUP BY p.product_category_name"""

COMMERCE_CATEGORY_REVENUE_SQL = f"""
SELECT row_number() OVER (ORDER BY sum({REVENUE}) DESC NULLS LAST, p.product_category_name ASC NULLS LAST) AS position,
       p.product_category_name, CAST(sum({REVENUE}) AS DECIMAL(18,2)) AS total_revenue
FROM shop_orders o JOIN order_lines l USING (order_id) JOIN products p USING (product_id)
WHERE year(o.order_purchase_timestamp) = 2024
GROUP BY p.product_category_name"""

COMMERCE_CATEGORY_REVENUE_BY_YEAR_SQL = f"""
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_year, p.product_category_name,
       CAST(sum({REVENUE}) AS DECIMAL(18,2)) AS total_revenue, count(*) AS n_lines
FROM shop_orders o JOIN order_lines l USING (order_id) JOIN products p USING (product_id)
GROUP BY ALL"""

COMMERCE_REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS order_month,
       count(DISTINCT o.order_id) AS n_orders, CAST(sum({REVENUE}) AS DECIMAL(18,2)) AS revenue
FROM shop_orders o JOIN order_lines l USING (order_id)
GROUP BY ALL"""

COMMERCE_SELLER_REVENUE_SQL = f"""
SELECT row_number() OVER (ORDER BY sum({REVENUE}) DESC NULLS LAST, seller_id ASC) AS position,
       seller_id, CAST(sum({REVENUE}) AS DECIMAL(18,2)) AS revenue, count(*) AS n_lines,
       count(DISTINCT order_id) AS n_orders
FROM order_lines WHERE seller_id IS NOT NULL GROUP BY seller_id"""

COMMERCE_ORDER_TOTALS_SQL = """
SELECT order_id, count(*) AS n_lines, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS items_total,
       CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS freight_total
FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id"""

POOR_REVIEWS_SQL = "WITH" + VALID_SCORES_CTE + """
SELECT order_id, review_id, score, review_comment_message_en, customer_trx_id, order_status, order_purchase_timestamp
FROM (SELECT DISTINCT * FROM scored) JOIN shop_orders USING (order_id) WHERE score <= 2"""
