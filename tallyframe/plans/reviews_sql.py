"""DuckDB statements that state the results of the review-text analyses, over the raw tables as views."""

TOKENS_CTE = r"""
kept_rows AS (
  SELECT id, review, aspect, category, sentiment,
         lower(regexp_replace(regexp_replace(review, '[",.!?:;()\[\]+\-*/\r\n]', ' ', 'g'),
                              '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t
  FROM hotel_reviews WHERE id IS NOT NULL AND review IS NOT NULL AND id <> 'id'
),
all_tokens AS (
  SELECT id, aspect, category, sentiment, CAST(e.pos AS INTEGER) AS pos, e.word FROM (
    SELECT *, unnest(list_transform(list_filter(string_split(t, ' '), lambda w: w <> ''),
                                    lambda w, i: struct_pack(pos := i - 1, word := w))) AS e
    FROM kept_rows)
),
tokens AS (SELECT * FROM all_tokens WHERE word NOT IN (SELECT stopword FROM stop_words)),
cleaned AS (
  SELECT id, list(word ORDER BY pos, word) AS words, aspect, category, sentiment
  FROM tokens GROUP BY id, aspect, category, sentiment
)"""

_W = "WITH" + TOKENS_CTE

REVIEW_TOKENS_SQL = _W + "\nSELECT id, aspect, category, sentiment, pos, word FROM all_tokens"

REVIEWS_CLEAN_SQL = _W + "\nSELECT id, words, aspect, category, sentiment FROM cleaned"

REVIEWS_TOP_WORDS_SQL = _W + """
SELECT row_number() OVER (ORDER BY count(*) DESC, word ASC) AS position, word, count(*) AS freq
FROM tokens WHERE category IS NOT NULL AND aspect IS NOT NULL
GROUP BY word ORDER BY count(*) DESC, word ASC LIMIT 5"""

REVIEWS_BY_CATEGORY_SQL = _W + """
SELECT category, count(*) AS total FROM cleaned WHERE category IS NOT NULL AND aspect IS NOT NULL GROUP BY category"""

REVIEWS_BY_ASPECT_SQL = _W + """
SELECT aspect, count(*) AS total FROM cleaned WHERE category IS NOT NULL AND aspect IS NOT NULL GROUP BY aspect"""

REVIEWS_ASPECT_SENTIMENT_SQL = _W + """
SELECT aspect, sentiment, count(*) AS total FROM cleaned WHERE aspect IS NOT NULL GROUP BY aspect, sentiment"""

REVIEWS_TOP_ASPECT_SQL = _W + """
SELECT sentiment, aspect, total FROM (
  SELECT sentiment, aspect, count(*) AS total,
         row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, aspect ASC) AS rn
  FROM cleaned WHERE aspect IS NOT NULL AND sentiment IN ('negative', 'positive') GROUP BY sentiment, aspect)
WHERE rn = 1"""

REVIEWS_CATEGORY_WORDS_SQL = _W + """
SELECT category, position, word, freq FROM (
  SELECT category, word, count(*) AS freq,
         row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, word ASC) AS position
  FROM (SELECT category, unnest(words) AS word FROM cleaned WHERE category IS NOT NULL) GROUP BY category, word)
WHERE position <= 5"""

REVIEWS_SENTIMENT_WORDS_SQL = _W + """
SELECT sentiment, category, position, word, freq FROM (
  SELECT sentiment, category, word, count(*) AS freq,
         row_number() OVER (PARTITION BY sentiment, category ORDER BY count(*) DESC, word ASC) AS position
  FROM (SELECT sentiment, category, unnest(words) AS word FROM cleaned
        WHERE category IS NOT NULL AND sentiment IN ('positive', 'negative'))
  GROUP BY sentiment, category, word)
WHERE position <= 5"""

REVIEWS_WORD_SENTIMENT_COUNTS_SQL = _W + """
SELECT word, sentiment, sum(c) AS freq, count(*) AS n_rows FROM (
  SELECT id, aspect, category, sentiment, word, count(*) AS c
  FROM (SELECT id, aspect, category, sentiment, unnest(words) AS word FROM cleaned)
  GROUP BY ALL)
GROUP BY word, sentiment"""

REVIEWS_ASPECT_WORDS_SQL = _W + """
SELECT aspect, sentiment, position, word, freq FROM (
  SELECT aspect, sentiment, word, count(*) AS freq,
         row_number() OVER (PARTITION BY aspect, sentiment ORDER BY count(*) DESC, word ASC) AS position
  FROM tokens WHERE aspect IS NOT NULL AND sentiment IS NOT NULL GROUP BY aspect, sentiment, word)
WHERE position <= 5"""

REVIEWS_PHRASES_SQL = _W + """,
texts AS (SELECT DISTINCT id, review, list_filter(string_split(t, ' '), lambda w: w <> '') AS t FROM kept_rows),
pairs AS (SELECT t[i] AS a, t[i + 1] AS b, count(*) AS o FROM (SELECT t, unnest(range(1, len(t))) AS i FROM texts) GROUP BY ALL),
m AS (SELECT *, sum(o) OVER (PARTITION BY a)::DOUBLE AS r, sum(o) OVER (PARTITION BY b)::DOUBLE AS c, sum(o) OVER ()::DOUBLE AS n FROM pairs),
s AS (SELECT a, b, o, r * c / n AS e, 2 * (o * ln(o * n / (r * c)) + CASE WHEN r > o THEN (r - o) * ln((r - o) * n / (r * (n - c))) ELSE 0 END
  + CASE WHEN c > o THEN (c - o) * ln((c - o) * n / ((n - r) * c)) ELSE 0 END
  + CASE WHEN n - r - c + o > 0 THEN (n - r - c + o) * ln((n - r - c + o) * n / ((n - r) * (n - c))) ELSE 0 END) AS g FROM m)
SELECT a, b, o, e, g FROM s WHERE o >= 5 AND o > e AND g >= 3.84"""
