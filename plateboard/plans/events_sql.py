"""DuckDB SQL stating what the events jobs return, over a view named ``events``."""

_REVIEWS = """
ev AS (
  SELECT CAST(user_id AS VARCHAR) AS cuisine,
         CASE WHEN coalesce(event_type = 'error', false) THEN 'Negative' ELSE 'Positive' END AS evaluation,
         CAST(json_extract(props, '$.k') AS BIGINT) AS points,
         CAST(floor(date_diff('day', DATE '2023-12-31', CAST(ts AS DATE)) / 2) AS BIGINT) AS batch_id
  FROM events
  WHERE json_valid(props) AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract(props, '$.k') AS BIGINT) IS NOT NULL
),
scored AS (
  SELECT *, coalesce(evaluation = 'Negative', false) AS neg FROM ev
)"""


def _ranked(scope: str, summary: str, threshold: str, limit: int) -> str:
    return f"""
t AS (SELECT {scope}, {threshold} AS threshold FROM {summary} GROUP BY {scope}),
ranked AS (
  SELECT s.{scope}, s.cuisine, s.reviews, s.neg_reviews, s.net_points, s.net_points::DOUBLE / s.reviews::DOUBLE AS avg_points,
         row_number() OVER (PARTITION BY s.{scope}
                            ORDER BY s.net_points::DOUBLE / s.reviews::DOUBLE DESC, s.reviews DESC, s.cuisine ASC NULLS FIRST)::BIGINT AS rank
  FROM {summary} s JOIN t USING ({scope})
  WHERE s.reviews >= t.threshold AND s.neg_reviews::DOUBLE / s.reviews::DOUBLE * 100 < {limit}
)
SELECT * FROM ranked WHERE rank <= 10"""


EVENTS_LEADERBOARD = f"""WITH {_REVIEWS},
summary AS (
  SELECT 0 AS scope, cuisine, count(*)::BIGINT AS reviews, count_if(neg)::BIGINT AS neg_reviews,
         sum(CASE WHEN neg THEN -points ELSE points END)::BIGINT AS net_points
  FROM scored GROUP BY cuisine
),
{_ranked("scope", "summary", "sum(reviews)::DOUBLE / count(*)::DOUBLE", 20).replace("SELECT * FROM ranked", "SELECT cuisine, reviews, neg_reviews, net_points, avg_points, rank FROM ranked")}"""

EVENTS_BATCH_LEADERBOARD = f"""WITH {_REVIEWS},
summary AS (
  SELECT batch_id, cuisine, count(*)::BIGINT AS reviews, count_if(neg)::BIGINT AS neg_reviews,
         sum(CASE WHEN neg THEN -points ELSE points END)::BIGINT AS net_points
  FROM scored WHERE batch_id IS NOT NULL GROUP BY batch_id, cuisine
),
{_ranked("batch_id", "summary", "sum(reviews)::BIGINT // count(*)::BIGINT", 10)}"""


def _windowed(size: int, slide: int) -> str:
    return f"""WITH {_REVIEWS},
per_batch AS (
  SELECT batch_id, cuisine, count(*)::BIGINT AS reviews, count_if(neg)::BIGINT AS neg_reviews,
         sum(CASE WHEN neg THEN -points ELSE points END)::BIGINT AS net_points
  FROM scored WHERE batch_id IS NOT NULL GROUP BY batch_id, cuisine
),
ends AS (SELECT e AS window_end FROM range(0, (SELECT max(batch_id) FROM per_batch) + 1) r(e) WHERE (e + 1) % {slide} = 0),
summary AS (
  SELECT e.window_end, p.cuisine, sum(p.reviews)::BIGINT AS reviews, sum(p.neg_reviews)::BIGINT AS neg_reviews,
         sum(p.net_points)::BIGINT AS net_points
  FROM ends e JOIN per_batch p ON p.batch_id BETWEEN greatest(0, e.window_end - {size - 1}) AND e.window_end
  GROUP BY 1, 2
),
{_ranked("window_end", "summary", "sum(reviews)::BIGINT // count(*)::BIGINT", 10)}"""


EVENTS_WINDOW_LEADERBOARD = _windowed(4, 4)
EVENTS_SLIDING_LEADERBOARD = _windowed(4, 2)
