"""DuckDB statements that state the report lines, over the raw tables as views."""

from tallyframe.plans.ratings_sql import CATALOG_CTE, COUNTED_RATINGS_CTE, VIEWERS_CTE, _with


def _fixed2(x: str) -> str:
    """Two decimals, half-up on the shortest decimal form of the double."""
    return f"printf('%.2f', round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), 2))"


_STATS = _with(COUNTED_RATINGS_CTE, CATALOG_CTE) + """,
stats AS (SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n FROM counted GROUP BY movie_id)"""

EXPORT_RATINGS_KEY_VALUE_SQL = _STATS + f"""
SELECT s.movie_id, coalesce(c.title, 'Unknown') || chr(9) || 'Average Rating: ' || {_fixed2('s.avg_rating')}
       || ' (Total Ratings: ' || s.n || ')' AS line
FROM stats s LEFT JOIN catalog c USING (movie_id)"""

_RATED = _with(COUNTED_RATINGS_CTE, CATALOG_CTE, VIEWERS_CTE) + """,
rated AS (SELECT c.*, v.gender, v.age FROM counted c JOIN viewers_t v USING (user_id))"""

RATINGS_GENDER_WIDE_REPORT_SQL = _RATED + f""",
per AS (
  SELECT movie_id, avg(rating) FILTER (WHERE gender = 'M') AS m, avg(rating) FILTER (WHERE gender = 'F') AS f
  FROM rated GROUP BY movie_id
)
SELECT c.movie_id, c.title || ':' || chr(9) || 'Male: ' || {_fixed2('coalesce(p.m, 0.0)')}
       || ', Female: ' || {_fixed2('coalesce(p.f, 0.0)')} AS line
FROM catalog c LEFT JOIN per p USING (movie_id)"""


def _cell(label: str, cond: str) -> str:
    mean = f"(sum(rating) FILTER (WHERE {cond}) / count(*) FILTER (WHERE {cond}))"
    return f"'{label}: ' || coalesce({_fixed2(mean)}, 'NA')"


RATINGS_AGE_WIDE_REPORT_SQL = _RATED + f""",
per AS (
  SELECT movie_id, '[' || {_cell('0-18', 'age <= 18')} || ', ' || {_cell('18-35', 'age > 18 AND age <= 35')}
         || ', ' || {_cell('35-50', 'age > 35 AND age <= 50')} || ', ' || {_cell('50+', 'age > 50')} || ']' AS body
  FROM rated WHERE age IS NOT NULL GROUP BY movie_id
)
SELECT c.movie_id, c.title || ':' || chr(9) || coalesce(p.body, '[0-18: NA, 18-35: NA, 35-50: NA, 50+: NA]') AS line
FROM catalog c LEFT JOIN per p USING (movie_id)"""

RATINGS_REPORT_SQL = _STATS + f""",
board AS (
  SELECT row_number() OVER (ORDER BY s.avg_rating DESC, s.movie_id ASC) AS pos, s.movie_id,
         coalesce(c.title, 'Không rõ tên') AS title, s.avg_rating, s.n
  FROM stats s LEFT JOIN catalog c USING (movie_id) WHERE s.n >= 5
),
best AS (SELECT * FROM board WHERE pos = 1),
total AS (SELECT count(*) AS k FROM board)
SELECT pos AS line_no, movie_id || ', ' || title || ', ' || {_fixed2('avg_rating')} || ', ' || n AS line FROM board
UNION ALL
SELECT total.k + x.i AS line_no, x.line FROM best, total, (
  SELECT 1 AS i, '' AS line UNION ALL SELECT 2, repeat('-', 50)
  UNION ALL SELECT 3, 'KET QUA: PHIM CO DIEM TRUNG BINH CAO NHAT'
  UNION ALL SELECT 4, 'ID phim: ' || (SELECT movie_id FROM best)
  UNION ALL SELECT 5, 'Ten phim: ' || (SELECT title FROM best)
  UNION ALL SELECT 6, 'Diem trung binh: ' || (SELECT {_fixed2('avg_rating')} FROM best) || ' / 5.0'
  UNION ALL SELECT 7, 'So luot danh gia: ' || (SELECT n FROM best) || ' luot'
  UNION ALL SELECT 8, repeat('-', 50)
) x"""

HOTEL_REVIEWS_CSV_ROUNDTRIP_SQL = "SELECT id, review, aspect, category, sentiment FROM hotel_reviews"
