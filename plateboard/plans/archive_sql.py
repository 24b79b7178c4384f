"""DuckDB SQL stating what the archive jobs return, over a view named ``reviews``.

Used by the tests as an independent statement of each result: the same
rules written as plain SQL on another engine.
"""

# Per-cuisine totals: reviews, negative reviews (label exactly 'Negative'), net signed points.
_SUMMARY = """
summary AS (
  SELECT cuisine,
         count(*)::BIGINT AS reviews,
         count_if(coalesce(evaluation = 'Negative', false))::BIGINT AS neg_reviews,
         sum(CASE WHEN coalesce(evaluation = 'Negative', false) THEN -points ELSE points END)::BIGINT AS net_points
  FROM reviews GROUP BY cuisine
)"""

_THRESHOLD = """
threshold AS (SELECT sum(reviews)::DOUBLE / count(*)::DOUBLE AS threshold FROM summary)"""

_QUALIFIED = """
qualified AS (
  SELECT s.* FROM summary s, threshold t
  WHERE s.reviews >= t.threshold AND s.neg_reviews::DOUBLE / s.reviews::DOUBLE * 100 < {limit}
)"""

_RANKED = """
SELECT cuisine, reviews, neg_reviews, net_points, net_points::DOUBLE / reviews::DOUBLE AS avg_points,
       row_number() OVER (ORDER BY net_points::DOUBLE / reviews::DOUBLE DESC, reviews DESC, cuisine ASC NULLS FIRST)::BIGINT AS rank
FROM qualified"""

PROJECT_REVIEWS = "SELECT cuisine, points, evaluation FROM reviews"

SIGNED_SCORES = """
SELECT review_id, cuisine,
       CASE WHEN coalesce(evaluation = 'Negative', false) THEN 1 ELSE 0 END::BIGINT AS neg_review,
       CASE WHEN coalesce(evaluation = 'Negative', false) THEN -points ELSE points END::BIGINT AS signed_points
FROM reviews"""

KEY_SUMMARY = f"WITH {_SUMMARY} SELECT * FROM summary"

TOTAL_REVIEWS = "SELECT count(*)::BIGINT AS total_reviews FROM reviews"

DISTINCT_KEYS = f"WITH {_SUMMARY} SELECT count(*)::BIGINT AS keys FROM summary"

MEAN_REVIEWS_PER_KEY = f"WITH {_SUMMARY}, {_THRESHOLD} SELECT threshold FROM threshold"

ATTACH_THRESHOLD = f"WITH {_SUMMARY}, {_THRESHOLD} SELECT s.*, t.threshold FROM summary s, threshold t"

NEGATIVE_PERCENTAGE = f"""WITH {_SUMMARY}
SELECT cuisine, reviews, neg_reviews, neg_reviews::DOUBLE / reviews::DOUBLE * 100 AS neg_pct FROM summary"""

AVERAGE_POINTS = f"""WITH {_SUMMARY}
SELECT cuisine, reviews, net_points, net_points::DOUBLE / reviews::DOUBLE AS avg_points FROM summary"""

INVERSE_REVIEW_SHARE = f"""WITH {_SUMMARY}
SELECT cuisine, reviews, round((SELECT sum(reviews) FROM summary)::DOUBLE / reviews::DOUBLE, 1) AS inverse_share FROM summary"""

ROUNDED_NEGATIVE_PERCENTAGE = f"""WITH {_SUMMARY}
SELECT cuisine, round(neg_reviews::DOUBLE / reviews::DOUBLE * 100, 1) AS neg_pct_rounded FROM summary"""

FILTER_SUPPORT = f"""WITH {_SUMMARY}, {_THRESHOLD}
SELECT s.* FROM summary s, threshold t WHERE s.reviews >= t.threshold"""

FILTER_NEGATIVE_SHARE = f"""WITH {_SUMMARY}
SELECT * FROM summary WHERE neg_reviews::DOUBLE / reviews::DOUBLE * 100 < 10"""

QUALIFIED_KEYS = f"WITH {_SUMMARY}, {_THRESHOLD}, {_QUALIFIED.format(limit=10)} SELECT * FROM qualified"

SORT_BY_VOLUME = f"""WITH {_SUMMARY}
SELECT *, row_number() OVER (ORDER BY reviews DESC, cuisine ASC NULLS FIRST)::BIGINT AS rank FROM summary"""

SORT_BY_SCORE = f"WITH {_SUMMARY}, {_THRESHOLD}, {_QUALIFIED.format(limit=10)} {_RANKED}"

LEADERBOARD = f"SELECT * FROM ({SORT_BY_SCORE}) WHERE rank <= 10"

TOP_K = LEADERBOARD

LEADERBOARD_FLOOR_THRESHOLD = f"""WITH {_SUMMARY},
threshold AS (SELECT sum(reviews)::BIGINT // count(*)::BIGINT AS threshold FROM summary),
{_QUALIFIED.format(limit=10)}
SELECT * FROM ({_RANKED}) WHERE rank <= 10"""

LIMIT_SWEEP_LEADERBOARD = f"""WITH {_SUMMARY}, {_THRESHOLD},
limits AS (SELECT unnest([5, 10, 15, 20, 25, 30])::BIGINT AS limit_pct),
ranked AS (
  SELECT l.limit_pct, s.cuisine, s.reviews, s.neg_reviews, s.net_points,
         s.net_points::DOUBLE / s.reviews::DOUBLE AS avg_points,
         row_number() OVER (PARTITION BY l.limit_pct
                            ORDER BY s.net_points::DOUBLE / s.reviews::DOUBLE DESC, s.reviews DESC, s.cuisine ASC NULLS FIRST)::BIGINT AS rank
  FROM summary s, threshold t, limits l
  WHERE s.reviews >= t.threshold AND s.neg_reviews::DOUBLE / s.reviews::DOUBLE * 100 < l.limit_pct
)
SELECT * FROM ranked WHERE rank <= 10"""

RESTAURANT_LEADERBOARD = """
WITH summary AS (
  SELECT restaurant_id, count(*)::BIGINT AS reviews,
         count_if(coalesce(evaluation = 'Negative', false))::BIGINT AS neg_reviews,
         sum(CASE WHEN coalesce(evaluation = 'Negative', false) THEN -points ELSE points END)::BIGINT AS net_points
  FROM reviews GROUP BY restaurant_id
),
threshold AS (SELECT sum(reviews)::DOUBLE / count(*)::DOUBLE AS threshold FROM summary),
ranked AS (
  SELECT s.*, s.net_points::DOUBLE / s.reviews::DOUBLE AS avg_points,
         row_number() OVER (ORDER BY s.net_points::DOUBLE / s.reviews::DOUBLE DESC, s.reviews DESC, s.restaurant_id ASC)::BIGINT AS rank
  FROM summary s, threshold t
  WHERE s.reviews >= t.threshold AND s.neg_reviews::DOUBLE / s.reviews::DOUBLE * 100 < 10
)
SELECT * FROM ranked WHERE rank <= 10"""

_DAY_SUMMARY = """
day_summary AS (
  SELECT CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS day, cuisine,
         count(*)::BIGINT AS reviews,
         count_if(coalesce(evaluation = 'Negative', false))::BIGINT AS neg_reviews,
         sum(CASE WHEN coalesce(evaluation = 'Negative', false) THEN -points ELSE points END)::BIGINT AS net_points
  FROM reviews GROUP BY 1, 2
)"""

DAILY_LEADERBOARD = f"""WITH {_DAY_SUMMARY},
t AS (SELECT day, sum(reviews)::DOUBLE / count(*)::DOUBLE AS threshold FROM day_summary GROUP BY day),
ranked AS (
  SELECT s.day, s.cuisine, s.reviews, s.neg_reviews, s.net_points, s.net_points::DOUBLE / s.reviews::DOUBLE AS avg_points,
         row_number() OVER (PARTITION BY s.day
                            ORDER BY s.net_points::DOUBLE / s.reviews::DOUBLE DESC, s.reviews DESC, s.cuisine ASC NULLS FIRST)::BIGINT AS rank
  FROM day_summary s JOIN t USING (day)
  WHERE s.reviews >= t.threshold AND s.neg_reviews::DOUBLE / s.reviews::DOUBLE * 100 < 10
)
SELECT * FROM ranked WHERE rank <= 10"""

WEEKLY_SLIDING_LEADERBOARD = f"""WITH {_DAY_SUMMARY},
ends AS (SELECT CAST(d AS DATE) AS window_end
         FROM range((SELECT min(day) FROM day_summary), (SELECT max(day) FROM day_summary) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
w AS (
  SELECT e.window_end, s.cuisine, sum(s.reviews)::BIGINT AS reviews, sum(s.neg_reviews)::BIGINT AS neg_reviews,
         sum(s.net_points)::BIGINT AS net_points
  FROM ends e JOIN day_summary s ON s.day BETWEEN e.window_end - 6 AND e.window_end
  GROUP BY 1, 2
),
t AS (SELECT window_end, sum(reviews)::BIGINT // count(*)::BIGINT AS threshold FROM w GROUP BY window_end),
ranked AS (
  SELECT w.*, w.net_points::DOUBLE / w.reviews::DOUBLE AS avg_points,
         row_number() OVER (PARTITION BY w.window_end
                            ORDER BY w.net_points::DOUBLE / w.reviews::DOUBLE DESC, w.reviews DESC, w.cuisine ASC NULLS FIRST)::BIGINT AS rank
  FROM w JOIN t USING (window_end)
  WHERE w.reviews >= t.threshold AND w.neg_reviews::DOUBLE / w.reviews::DOUBLE * 100 < 10
)
SELECT * FROM ranked WHERE rank <= 10"""

RESULT_PREVIEW = LEADERBOARD
LEADERBOARD_EXPORT = SORT_BY_SCORE
