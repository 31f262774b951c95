"""DuckDB statement of the basket rules, which lists every set of categories of every order."""

COMMERCE_BASKET_RULES_SQL = """
WITH RECURSIVE b AS (
  SELECT DISTINCT order_id, product_category_name AS c FROM order_lines JOIN products USING (product_id)
  WHERE order_id IS NOT NULL AND product_category_name IS NOT NULL),
s AS (
  SELECT order_id, [c] AS items, c AS last FROM b
  UNION ALL SELECT s.order_id, list_append(s.items, b.c), b.c FROM s JOIN b ON b.order_id = s.order_id AND b.c > s.last),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
f AS (SELECT items, count(*) AS k FROM s GROUP BY items),
r AS (
  SELECT items, k, unnest(items) AS consequent FROM f, n WHERE len(items) > 1 AND k >= 5 AND 1000 * k >= n.n)
SELECT a.items, r.consequent, r.k, r.k / a.k, (r.k / a.k) / (c.k / n.n)
FROM r JOIN f a ON a.items = list_filter(r.items, lambda x: x <> r.consequent) JOIN f c ON c.items = [r.consequent], n"""
