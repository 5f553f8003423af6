"""Reference SQL for the queries whose result plain SQL can state.

Each constant is a DuckDB query over views named after the tables
(``review_feed``, ``restaurant_reviews``, ``new_reviews``,
``review_predictions``, ``model_metrics``).  They restate the rules of the
Spark queries independently, so the test suite can compare the two engines
on the same Parquet files.  Queries that depend on Porter stems or on fitted
models have no SQL here.
"""

from tastemeter.functions.text import STOP_WORDS

# One character of Unicode whitespace (RE2 syntax, same class as the Spark code).
_WS = r"[\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\p{Z}]"
_NON_WS = r"[^\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\p{Z}]"

_LEADING_NUMBER = r"TRY_CAST(regexp_extract(Rating, '([0-9]+\.?[0-9]*)', 1) AS DOUBLE)"

_ANOMALY = ("(contains(lower(Rating), 'like') OR contains(lower(Rating), 'review') "
            "OR contains(lower(Rating), 'nan'))")

_LENIENT = (f"CASE WHEN Rating IS NULL OR {_ANOMALY} THEN NULL "
            f"WHEN {_LEADING_NUMBER} BETWEEN 1 AND 5 THEN {_LEADING_NUMBER} END")

_USABLE_TEXT = (f"(Review IS NOT NULL AND regexp_matches(Review, '{_NON_WS}') "
                "AND length(Review) > 10)")

_STRICT = (f"CASE WHEN regexp_matches(Rating, '^{_WS}*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+){_WS}*$') "
           f"THEN TRY_CAST(trim(regexp_replace(Rating, '{_WS}', ' ', 'g')) AS DOUBLE) END")

# Feed lines whose rating passes the lenient parse and whose text is usable.
USABLE_FEED = f"""
SELECT * FROM (SELECT *, {_LENIENT} AS rating_value FROM review_feed) t
WHERE rating_value IS NOT NULL AND {_USABLE_TEXT}
"""


def _pct(count: str, total: str) -> str:
    return f"floor(({count} * 2000 + {total}) / (2.0 * {total})) / 10.0"


CLEAN_RATINGS = f"""
SELECT row_no, Rating AS raw_rating, parsed AS rating FROM (
  SELECT row_no, Rating, {_LENIENT} AS parsed FROM review_feed) t
WHERE parsed IS NOT NULL
"""

COERCE_RATINGS = f"""
SELECT row_no, Rating AS raw_rating, parsed AS rating FROM (
  SELECT row_no, Rating, {_STRICT} AS parsed FROM review_feed) t
WHERE parsed BETWEEN 1 AND 5
"""

CLEAN_TEXT = f"SELECT row_no, Review FROM review_feed WHERE {_USABLE_TEXT}"

LABEL_SENTIMENT = f"""
SELECT row_no, rating_value AS rating,
       CASE WHEN rating_value > 3 THEN 'Positive' ELSE 'Negative' END AS sentiment
FROM ({USABLE_FEED}) u WHERE rating_value <> 3
"""

CLASS_BALANCE = f"""
SELECT 'Positive' AS sentiment, count(*) FILTER (WHERE rating_value > 3) AS count
FROM ({USABLE_FEED}) u
UNION ALL
SELECT 'Negative', count(*) FILTER (WHERE rating_value < 3) FROM ({USABLE_FEED}) u
"""

CLEANING_FUNNEL = f"""
WITH steps AS (
  SELECT CASE WHEN Rating IS NULL THEN 1
              WHEN contains(lower(Rating), 'like') THEN 2
              WHEN contains(lower(Rating), 'review') THEN 3
              WHEN contains(lower(Rating), 'nan') THEN 4
              WHEN {_LEADING_NUMBER} IS NULL THEN 5
              WHEN NOT ({_LEADING_NUMBER} BETWEEN 1 AND 5) THEN 6
              WHEN NOT {_USABLE_TEXT} THEN 7
              WHEN {_LEADING_NUMBER} = 3 THEN 8
              ELSE 0 END AS step
  FROM review_feed),
rules(step, rule) AS (VALUES (1, 'null_rating'), (2, 'like'), (3, 'review'), (4, 'nan'),
  (5, 'no_number'), (6, 'out_of_range'), (7, 'bad_text'), (8, 'neutral')),
counted AS (
  SELECT r.step, r.rule, (SELECT count(*) FROM steps s WHERE s.step = r.step) AS removed
  FROM rules r)
SELECT step, rule, removed,
       (SELECT count(*) FROM review_feed)
         - sum(removed) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS remaining
FROM counted
"""

VALIDATE_REVIEWS = f"""
SELECT count(*) FILTER (WHERE v IS NOT NULL) AS numeric_count,
       count(*) FILTER (WHERE v IS NULL) AS non_numeric_count,
       count(*) FILTER (WHERE v < 1 OR v > 5) AS out_of_range_count,
       (count(*) FILTER (WHERE v IS NULL) = 0 AND count(*) FILTER (WHERE v < 1 OR v > 5) = 0)
         AS is_valid
FROM (SELECT {_STRICT} AS v FROM review_feed) t
"""

DISTINCT_RATINGS = "SELECT DISTINCT Rating FROM review_feed"

DESCRIBE_NUMERIC = f"""
SELECT 'Rating' AS column, count(rating_value) AS count, avg(rating_value) AS mean,
       stddev_samp(rating_value) AS std, min(rating_value) AS min,
       quantile_cont(rating_value, 0.25) AS p25, quantile_cont(rating_value, 0.5) AS p50,
       quantile_cont(rating_value, 0.75) AS p75, max(rating_value) AS max
FROM ({USABLE_FEED}) u
UNION ALL
SELECT 'Pictures', count(Pictures), avg(Pictures), stddev_samp(Pictures), min(Pictures),
       quantile_cont(Pictures, 0.25), quantile_cont(Pictures, 0.5),
       quantile_cont(Pictures, 0.75), max(Pictures)
FROM ({USABLE_FEED}) u
"""

_FEED_COLUMNS = (("row_no", "bigint"), ("source_file", "string"), ("Restaurant", "string"),
                 ("Reviewer", "string"), ("Review", "string"), ("Rating", "string"),
                 ("Metadata", "string"), ("Time", "string"), ("Pictures", "bigint"))

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, '{t}' AS dtype, count({c}) AS non_null, "
    f"count(*) - count({c}) AS nulls FROM review_feed" for c, t in _FEED_COLUMNS)

MISSING_VALUE_PROFILE = f'SELECT "column", nulls FROM ({COLUMN_PROFILE}) p WHERE nulls > 0'

RATING_DISTRIBUTION = f"""
WITH u AS ({USABLE_FEED}), g AS (SELECT rating_value AS rating, count(*) AS count FROM u GROUP BY 1)
SELECT rating, count, {_pct('count', '(SELECT count(*) FROM u)')} AS percentage FROM g
"""

STORED_RATING_DISTRIBUTION = f"""
WITH r AS (SELECT CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating
           FROM restaurant_reviews),
     g AS (SELECT rating, count(*) AS count FROM r GROUP BY 1)
SELECT rating, count, {_pct('count', '(SELECT count(*) FROM r)')} AS percentage FROM g
"""

REVIEW_LENGTH = "SELECT row_no, length(Review) AS review_length FROM review_feed"

LENGTH_HISTOGRAM = f"""
WITH l AS (SELECT length(Review) AS len FROM ({USABLE_FEED}) u),
     s AS (SELECT min(len) AS mn, max(len) AS mx FROM l),
     b AS (SELECT CASE WHEN s.mx = s.mn THEN 26
                       ELSE least(CAST(floor((l.len - s.mn) * 50 / (s.mx - s.mn)) AS BIGINT) + 1, 50)
                  END AS bin
           FROM l, s),
     c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
     bins AS (SELECT range + 1 AS bin FROM range(50))
SELECT bins.bin,
       CASE WHEN s.mx = s.mn THEN s.mn - 0.5 ELSE s.mn END
         + (bins.bin - 1) * (CASE WHEN s.mx = s.mn THEN 1.0 ELSE s.mx - s.mn END) / 50 AS lo,
       CASE WHEN s.mx = s.mn THEN s.mn - 0.5 ELSE s.mn END
         + bins.bin * (CASE WHEN s.mx = s.mn THEN 1.0 ELSE s.mx - s.mn END) / 50 AS hi,
       coalesce(c.cnt, 0) AS count
FROM bins CROSS JOIN s LEFT JOIN c ON c.bin = bins.bin
"""

LENGTH_DENSITY = f"""
WITH l AS (SELECT CAST(length(Review) AS DOUBLE) AS len FROM ({USABLE_FEED}) u),
     s AS (SELECT count(*) AS n, stddev_samp(len) AS sd, min(len) AS mn, max(len) AS mx FROM l),
     p AS (SELECT s.*, s.sd * pow(s.n, -0.2) AS h FROM s WHERE s.sd > 0),
     grid AS (SELECT p.mn + j.range * (p.mx - p.mn) / 199 AS x FROM p, range(200) j)
SELECT grid.x,
       sum(exp(-pow(grid.x - l.len, 2) / (2 * p.h * p.h))) / (p.n * p.h * sqrt(2 * pi())) AS density,
       sum(exp(-pow(grid.x - l.len, 2) / (2 * p.h * p.h))) / (p.n * p.h * sqrt(2 * pi()))
         * p.n * (p.mx - p.mn) / 50 AS scaled_count
FROM grid, l, p
GROUP BY grid.x, p.n, p.h, p.mx, p.mn
"""

SHORTEN_NAMES = """
SELECT Restaurant,
       CASE WHEN length(Restaurant) > 25 THEN substring(Restaurant, 1, 22) || '...'
            ELSE Restaurant END AS short_name
FROM (SELECT DISTINCT Restaurant FROM review_feed WHERE Restaurant IS NOT NULL) d
"""

TOP_RESTAURANTS = f"""
WITH g AS (SELECT Restaurant AS restaurant_name, count(*) AS review_count
           FROM ({USABLE_FEED}) u WHERE Restaurant IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, restaurant_name) AS INTEGER) AS rank,
       restaurant_name,
       CASE WHEN length(restaurant_name) > 25 THEN substring(restaurant_name, 1, 22) || '...'
            ELSE restaurant_name END AS short_name,
       review_count
FROM g ORDER BY review_count DESC, restaurant_name LIMIT 10
"""

TOP_RESTAURANTS_STORED = """
WITH g AS (SELECT min(restaurant_name) AS restaurant_name, count(*) AS review_count
           FROM restaurant_reviews
           GROUP BY strip_accents(lower(rtrim(restaurant_name))))
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, lower(restaurant_name) NULLS LAST,
                                 restaurant_name NULLS LAST) AS INTEGER) AS rank,
       restaurant_name, review_count
FROM g ORDER BY review_count DESC, lower(restaurant_name) NULLS LAST,
                restaurant_name NULLS LAST LIMIT 10
"""

PREVIEW_REVIEWS = "SELECT * FROM restaurant_reviews ORDER BY id LIMIT 5"

INVALID_RATING_SAMPLES = f"""
WITH v AS (SELECT row_no, Rating AS value, {_STRICT} AS num FROM review_feed)
(SELECT 'non_numeric' AS kind, row_no, value FROM v WHERE num IS NULL ORDER BY row_no LIMIT 5)
UNION ALL
(SELECT 'out_of_range', row_no, value FROM v WHERE num < 1 OR num > 5 ORDER BY row_no LIMIT 5)
"""

NORMALIZE_COLUMNS = """
SELECT id, review_text AS Review, rating AS Rating, restaurant_name AS Restaurant
FROM restaurant_reviews
"""

TO_STORAGE_COLUMNS = """
SELECT row_no, Review AS review_text, Rating AS rating, Restaurant AS restaurant_name
FROM review_feed WHERE Review IS NOT NULL AND Rating IS NOT NULL
"""

PENDING_REVIEWS = "SELECT id, review_text AS Review FROM new_reviews WHERE sentiment IS NULL"

READ_REVIEWS_QUERY = f"""
SELECT id, review_text AS Review, rating AS Rating, restaurant_name AS Restaurant
FROM restaurant_reviews
WHERE NOT isnan(rating) AND rating BETWEEN 1 AND 5
  AND review_text IS NOT NULL AND regexp_matches(review_text, '{_NON_WS}')
  AND length(review_text) > 10
"""

RESTAURANT_SENTIMENT_SUMMARY = f"""
SELECT Restaurant, count(*) AS reviews, avg(rating_value) AS avg_rating,
       CAST(count(*) FILTER (WHERE rating_value > 3) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE rating_value <> 3), 0) AS positive_share
FROM ({USABLE_FEED}) u GROUP BY Restaurant
"""

TABLE_ROW_COUNTS = """
SELECT 'restaurant_reviews' AS table_name, count(*) AS row_count FROM restaurant_reviews
UNION ALL SELECT 'new_reviews', count(*) FROM new_reviews
UNION ALL SELECT 'review_predictions', count(*) FROM review_predictions
UNION ALL SELECT 'model_metrics', count(*) FROM model_metrics
"""

CLEAR_REVIEW_TABLES = """
SELECT 'restaurant_reviews' AS table_name, count(*) AS rows_before, 0 AS rows_after
FROM restaurant_reviews
UNION ALL SELECT 'new_reviews', count(*), 0 FROM new_reviews
UNION ALL SELECT 'review_predictions', count(*), 0 FROM review_predictions
UNION ALL SELECT 'model_metrics', count(*), 0 FROM model_metrics
"""

_TOKENS = (f"regexp_extract_all(regexp_replace(lower(coalesce(Review, '')), "
           f"'[^a-z\\x{{09}}-\\x{{0d}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]', '', 'g'), '[a-z]+')")

TOKENIZE_REVIEWS = f"SELECT row_no, {_TOKENS} AS tokens FROM review_feed"

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS) + "]"

REMOVE_STOPWORDS = f"""
SELECT row_no, list_filter({_TOKENS}, lambda t: length(t) >= 3 AND NOT list_contains({_STOP_LIST}, t))
  AS tokens
FROM review_feed
"""

IMPORT_REVIEWS = f"""
SELECT row_no, Review AS review_text, rating_value AS rating, Restaurant AS restaurant_name
FROM ({USABLE_FEED}) u
"""

IMPORT_REVIEWS_STREAM = f"""
SELECT row_no, source_file, Review AS review_text, rating_value AS rating,
       Restaurant AS restaurant_name
FROM ({USABLE_FEED}) u
"""

_MISSING = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
            "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

READ_REVIEWS_CSV = f"""
SELECT row_no,
       CASE WHEN Restaurant IN ({_MISSING}) THEN NULL ELSE Restaurant END AS Restaurant,
       CASE WHEN Review IN ({_MISSING}) THEN NULL ELSE Review END AS Review,
       CASE WHEN Rating IN ({_MISSING}) THEN NULL ELSE Rating END AS Rating
FROM review_feed
"""

REMOVE_REPEATED_REVIEWS = """
SELECT min(id) AS id, review_text, rating, restaurant_name, count(*) AS copies
FROM restaurant_reviews GROUP BY review_text, rating, restaurant_name
"""

RESOLVE_REVIEW_SENTIMENT = """
WITH votes AS (
    SELECT r.id, r.sentiment, count(*) FILTER (p.prediction = 'Positive') AS yes,
           count(*) FILTER (p.prediction = 'Negative') AS no
    FROM new_reviews r LEFT JOIN review_predictions p ON p.id = r.id GROUP BY r.id, r.sentiment)
SELECT id,
       CASE WHEN sentiment IN ('Positive', 'Negative') THEN sentiment
            WHEN yes > no THEN 'Positive' WHEN no > yes THEN 'Negative' END AS final_sentiment,
       CASE WHEN sentiment IN ('Positive', 'Negative') THEN 'human' WHEN yes <> no THEN 'model'
            WHEN yes > 0 THEN 'conflict' ELSE 'none' END AS source,
       yes AS positive_votes, no AS negative_votes
FROM votes
"""
