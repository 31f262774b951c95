"""DuckDB statements that state the results of the rating analyses, over the raw tables as views.

They are independent restatements used to check the Spark plans, written from the same counting
rules: trimming of characters up to U+0020, finite-number ratings, latest catalogue line per id.
"""

_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _t(expr: str) -> str:
    return _TRIM.format(expr)


COUNTED_RATINGS_CTE = f"""
typed AS (
  SELECT {_t('user_id')} AS user_id, {_t('movie_id')} AS movie_id, {_t('rating')} AS r, {_t('ts')} AS t
  FROM movie_ratings
),
counted AS (
  SELECT user_id, movie_id, CAST(r AS DOUBLE) AS rating,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS ts
  FROM typed
  WHERE user_id <> '' AND movie_id <> ''
    AND regexp_full_match(r, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(r AS DOUBLE))
)"""

CATALOG_CTE = f"""
parsed AS (
  SELECT {_t("split_part(line, ',', 1)")} AS movie_id,
         regexp_extract(line, '(?s)^[^,]*,(.*),[^,]*$', 1) AS title,
         regexp_extract(line, '(?s),([^,]*)$', 1) AS genres_text,
         line_no
  FROM movie_catalog
  WHERE length(line) - length(replace(line, ',', '')) >= 2
),
catalog AS (
  SELECT movie_id, arg_max(title, line_no) AS title, arg_max(genres_text, line_no) AS genres_text,
         max(line_no) AS line_no
  FROM parsed GROUP BY movie_id
),
genre_lists AS (
  SELECT movie_id, list_filter(list_transform(string_split(genres_text, '|'), lambda g: {_t('g')}),
                               lambda g: g <> '') AS genres
  FROM catalog
)"""

VIEWERS_CTE = f"""
viewers_t AS (
  SELECT {_t('user_id')} AS user_id, gender,
         CASE WHEN regexp_full_match({_t('age')}, '[+-]?[0-9]+') THEN TRY_CAST({_t('age')} AS INTEGER) END AS age,
         {_t('occupation_id')} AS occupation_id
  FROM viewers
)"""

# The calendar repeats every 400 years or 146,097 days.
UTC_YEAR = (
    "CAST(floor(ts / 86400 / 146097) * 400 + year(DATE '1970-01-01' + "
    "CAST(floor(ts / 86400) - floor(ts / 86400 / 146097) * 146097 AS INTEGER)) AS INTEGER)"
)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


MOVIE_STATS = _with(COUNTED_RATINGS_CTE, CATALOG_CTE) + """,
stats AS (SELECT movie_id, sum(rating) AS s, count(*) AS n FROM counted GROUP BY movie_id),
by_movie AS (
  SELECT s.movie_id, coalesce(c.title, 'Unknown') AS title, s.s / s.n AS avg_rating, s.n AS n_ratings
  FROM stats s LEFT JOIN catalog c USING (movie_id)
)"""

RATINGS_BY_MOVIE_SQL = MOVIE_STATS + "\nSELECT movie_id, title, avg_rating, n_ratings FROM by_movie"

RATINGS_LEADERBOARD_SQL = MOVIE_STATS + """
SELECT row_number() OVER (ORDER BY avg_rating DESC, movie_id ASC) AS position, movie_id, title, avg_rating, n_ratings
FROM by_movie WHERE n_ratings >= 5"""

RATINGS_BEST_MOVIE_SQL = MOVIE_STATS + """
SELECT movie_id, title, avg_rating, n_ratings FROM by_movie WHERE n_ratings >= 5
ORDER BY avg_rating DESC, movie_id ASC LIMIT 1"""

INGEST_RATINGS_SQL = _with(COUNTED_RATINGS_CTE) + "\nSELECT user_id, movie_id, rating, ts FROM counted"

INGEST_MOVIE_CATALOG_SQL = _with(CATALOG_CTE) + """
SELECT c.movie_id, c.title, g.genres, c.line_no FROM catalog c JOIN genre_lists g USING (movie_id)"""

MOVIE_GENRES_SQL = _with(CATALOG_CTE) + """
SELECT movie_id, CAST(e.pos AS INTEGER) AS pos, e.genre FROM (
  SELECT movie_id, unnest(list_transform(genres, lambda g, i: struct_pack(pos := i - 1, genre := g))) AS e
  FROM genre_lists)"""

INGEST_VIEWERS_SQL = _with(VIEWERS_CTE) + """
SELECT user_id, gender, age, occupation_id,
  CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35' WHEN age <= 50 THEN '35-50'
       WHEN age IS NOT NULL THEN '50+' END AS band_closed_right,
  CASE WHEN age < 18 THEN '<18' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49'
       WHEN age IS NOT NULL THEN '50+' ELSE 'Unknown' END AS band_closed_left
FROM viewers_t"""

_GENRE_FANOUT = """
fan AS (
  SELECT unnest(coalesce(g.genres, CASE WHEN g.movie_id IS NULL THEN ['Unknown'] END)) AS genre, c.*
  FROM counted_k c LEFT JOIN genre_lists g USING (movie_id)
)"""

RATINGS_BY_GENRE_SQL = _with(COUNTED_RATINGS_CTE, CATALOG_CTE) + """,
counted_k AS (SELECT movie_id, rating FROM counted),""" + _GENRE_FANOUT + """
SELECT row_number() OVER (ORDER BY sum(rating) / count(*) DESC, genre ASC) AS position,
       genre, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM fan GROUP BY genre"""

RATINGS_BY_GENRE_YEAR_SQL = _with(COUNTED_RATINGS_CTE, CATALOG_CTE) + f""",
counted_k AS (SELECT movie_id, rating, {UTC_YEAR} AS year FROM counted),""" + _GENRE_FANOUT + """
SELECT genre, year, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings FROM fan GROUP BY genre, year"""

_KNOWN = _with(COUNTED_RATINGS_CTE, CATALOG_CTE, VIEWERS_CTE) + """,
rated AS (SELECT c.*, v.gender, v.age, v.occupation_id FROM counted c JOIN viewers_t v USING (user_id))"""

RATINGS_BY_GENDER_SQL = _KNOWN + """
SELECT r.movie_id, r.gender, sum(rating) / count(*) AS avg_rating, coalesce(any_value(c.title), 'Unknown') AS title
FROM rated r LEFT JOIN catalog c USING (movie_id) GROUP BY r.movie_id, r.gender"""

RATINGS_BY_GENDER_WIDE_SQL = _KNOWN + """,
per AS (
  SELECT movie_id, avg(rating) FILTER (WHERE gender = 'M') AS m, avg(rating) FILTER (WHERE gender = 'F') AS f
  FROM rated GROUP BY movie_id
)
SELECT c.movie_id, c.title, coalesce(p.m, 0.0) AS male_avg, coalesce(p.f, 0.0) AS female_avg
FROM catalog c LEFT JOIN per p USING (movie_id)"""

RATINGS_BY_AGE_WIDE_SQL = _KNOWN + """,
per AS (
  SELECT movie_id,
    sum(rating) FILTER (WHERE age <= 18) / count(*) FILTER (WHERE age <= 18) AS a,
    sum(rating) FILTER (WHERE age > 18 AND age <= 35) / count(*) FILTER (WHERE age > 18 AND age <= 35) AS b,
    sum(rating) FILTER (WHERE age > 35 AND age <= 50) / count(*) FILTER (WHERE age > 35 AND age <= 50) AS c,
    sum(rating) FILTER (WHERE age > 50) / count(*) FILTER (WHERE age > 50) AS d
  FROM rated WHERE age IS NOT NULL GROUP BY movie_id
)
SELECT c.movie_id, c.title, p.a AS age_0_18, p.b AS age_18_35, p.c AS age_35_50, p.d AS age_50_plus
FROM catalog c LEFT JOIN per p USING (movie_id)"""

RATINGS_BY_AGE_SQL = _KNOWN + """,
grouped AS (
  SELECT movie_id, CASE WHEN age < 18 THEN '<18' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49'
                        WHEN age IS NOT NULL THEN '50+' ELSE 'Unknown' END AS age_group, rating
  FROM rated
)
SELECT g.movie_id, g.age_group, sum(rating) / count(*) AS avg_rating, coalesce(any_value(c.title), 'Unknown') AS title
FROM grouped g LEFT JOIN catalog c USING (movie_id) GROUP BY g.movie_id, g.age_group"""

RATINGS_BY_OCCUPATION_SQL = _with(COUNTED_RATINGS_CTE, VIEWERS_CTE) + """,
resolved AS (
  SELECT c.rating,
    CASE WHEN v.user_id IS NULL OR v.occupation_id IS NULL THEN 'Unknown'
         ELSE coalesce(o.occupation, v.occupation_id) END AS occupation
  FROM counted c LEFT JOIN viewers_t v USING (user_id)
  LEFT JOIN occupations o ON o.occupation_id = v.occupation_id
)
SELECT row_number() OVER (ORDER BY sum(rating) / count(*) DESC, occupation ASC) AS position,
       occupation, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM resolved GROUP BY occupation"""

RATINGS_BY_YEAR_SQL = _with(COUNTED_RATINGS_CTE) + f"""
SELECT {UTC_YEAR} AS year, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM counted GROUP BY 1 ORDER BY 1 NULLS LAST"""

RATINGS_USER_ACTIVITY_SQL = _with(COUNTED_RATINGS_CTE) + """
SELECT user_id, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating, count(DISTINCT movie_id) AS n_movies,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM counted GROUP BY user_id"""

RATINGS_ORPHANS_SQL = _with(COUNTED_RATINGS_CTE, CATALOG_CTE, VIEWERS_CTE) + """
SELECT
  (SELECT count(*) FROM counted WHERE movie_id NOT IN (SELECT movie_id FROM catalog)) AS orphan_movie_ratings,
  (SELECT count(DISTINCT movie_id) FROM counted WHERE movie_id NOT IN (SELECT movie_id FROM catalog)) AS orphan_movies,
  (SELECT count(*) FROM counted c WHERE NOT EXISTS (SELECT 1 FROM viewers_t v WHERE v.user_id = c.user_id)) AS unknown_user_ratings,
  (SELECT count(*) FROM catalog WHERE movie_id NOT IN (SELECT movie_id FROM counted)) AS unrated_movies,
  (SELECT count(*) FROM movie_ratings) - (SELECT count(*) FROM counted) AS rejected_rows"""

RATINGS_GENRE_LEADERBOARD_SQL = MOVIE_STATS + """,
placed AS (
  SELECT DISTINCT unnest(coalesce(g.genres, ['Unknown'])) AS genre, m.movie_id, m.title, m.avg_rating, m.n_ratings
  FROM by_movie m LEFT JOIN genre_lists g USING (movie_id) WHERE m.n_ratings >= 5)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id ASC) AS position,
       movie_id, title, avg_rating, n_ratings FROM placed"""

MOVIES_ALSO_LIKED_SQL = MOVIE_STATS + """,
likes AS (SELECT DISTINCT user_id, movie_id FROM counted WHERE rating >= 4),
n AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_both
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 5),
scored AS (
  SELECT p.movie_id, similar_id, n_both, n_both / (x.n + y.n - n_both) AS similarity
  FROM pairs p JOIN n x ON x.movie_id = p.movie_id JOIN n y ON y.movie_id = p.similar_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id ASC) AS position FROM scored)
SELECT r.movie_id, position, similar_id, coalesce(c.title, 'Unknown'), n_both, similarity
FROM ranked r LEFT JOIN catalog c ON c.movie_id = r.similar_id WHERE position <= 5"""

VIEWER_RECOMMENDATIONS_SQL = MOVIES_ALSO_LIKED_SQL[: MOVIES_ALSO_LIKED_SQL.rindex("\nSELECT r.movie_id")] + """,
scores AS (
  SELECT user_id, similar_id AS movie_id, sum(similarity) AS score FROM likes JOIN ranked USING (movie_id)
  WHERE position <= 5 AND (user_id, similar_id) NOT IN (SELECT (user_id, movie_id) FROM counted) GROUP BY ALL),
places AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS place FROM scores)
SELECT user_id, place, p.movie_id, coalesce(c.title, 'Unknown'), score FROM places p LEFT JOIN catalog c USING (movie_id) WHERE place <= 10"""
