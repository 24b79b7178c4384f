"""DuckDB SQL stating what the static feed jobs return, over views ``review_lines`` and ``feed_files``.

DuckDB's JSON reader is strict (no single quotes, NaN, leading zeros or
trailing text), so validity is stated with ``json_valid`` and ``json_type``.
"""

def valid_reviews_cte(reviews: str = "reviews", fractions: bool = False) -> str:
    """The CTEs ``typed``, ``valid`` and ``reviews``: valid lines, the last with their tick and a negative flag.

    With ``fractions``, points may be any number that is finite as a double.
    """
    points, kinds = ("DOUBLE", "'BIGINT', 'UBIGINT', 'DOUBLE'") if fractions else ("BIGINT", "'BIGINT', 'UBIGINT'")
    return f"""
typed AS (
  SELECT file_name, line_no, value,
         CASE WHEN json_valid(value) THEN json_type(value) END AS t,
         CASE WHEN json_valid(value) THEN json_type(value, '$.cuisine') END AS ct,
         CASE WHEN json_valid(value) THEN json_type(value, '$.evaluation') END AS et,
         CASE WHEN json_valid(value) THEN json_type(value, '$.points') END AS pt,
         CASE WHEN json_valid(value) THEN value ->> '$.cuisine' END AS cv,
         CASE WHEN json_valid(value) THEN value ->> '$.evaluation' END AS ev,
         CASE WHEN json_valid(value) THEN value ->> '$.points' END AS pv,
         CASE WHEN json_valid(value) AND json_type(value, '$.posted_at') = 'VARCHAR'
              THEN value ->> '$.posted_at' END AS posted_text
  FROM review_lines
),
valid AS (
  SELECT file_name, line_no, value,
         cv AS cuisine, ev AS evaluation, CAST(pv AS {points}) AS points, posted_text
  FROM (
    SELECT *, coalesce(t = 'OBJECT' AND ct IN ('VARCHAR', 'NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                       AND et IN ('VARCHAR', 'NULL') AND pt IN ({kinds})
                       AND isfinite(TRY_CAST(pv AS {points})::DOUBLE), false) AS ok
    FROM typed
  )
  WHERE ok
),
{reviews} AS (
  SELECT v.file_name, v.line_no, f.tick::BIGINT AS tick, v.cuisine, v.evaluation, v.points,
         coalesce(v.evaluation = 'Negative', false) AS neg, v.posted_text
  FROM valid v JOIN feed_files f USING (file_name)
)"""


_VALID = valid_reviews_cte()

_TICK_SUMMARY = """
tick_summary AS (
  SELECT tick, cuisine, count(*)::BIGINT AS reviews, count_if(neg)::BIGINT AS neg_reviews,
         sum(CASE WHEN neg THEN -points ELSE points END)::BIGINT AS net_points
  FROM reviews GROUP BY tick, cuisine
),
tick_totals AS (
  SELECT tick, sum(reviews)::BIGINT AS total_reviews, count(*)::BIGINT AS keys FROM tick_summary GROUP BY tick
)"""

_WITH_TICKS = f"WITH {_VALID}, {_TICK_SUMMARY}"

def _ranked(scope: str, summary: str, k: int | None, limit: int = 10) -> str:
    cut = f"WHERE rank <= {k}" if k is not None else ""
    return f"""
thr AS (SELECT {scope}, sum(reviews)::BIGINT // count(*)::BIGINT AS threshold FROM {summary} GROUP BY {scope}),
ranked AS (
  SELECT s.{scope}, s.cuisine, s.reviews, s.neg_reviews, s.net_points, s.net_points::DOUBLE / s.reviews::DOUBLE AS avg_points,
         row_number() OVER (PARTITION BY s.{scope}
                            ORDER BY s.net_points::DOUBLE / s.reviews::DOUBLE DESC, s.reviews DESC, s.cuisine ASC NULLS FIRST)::BIGINT AS rank
  FROM {summary} s JOIN thr USING ({scope})
  WHERE s.reviews >= thr.threshold AND s.neg_reviews::DOUBLE / s.reviews::DOUBLE * 100 < {limit}
)
SELECT * FROM ranked {cut}"""


JSON_INGEST = f"WITH {_VALID} SELECT file_name, line_no, tick, cuisine, evaluation, points FROM reviews"

INGEST_ERROR_SUMMARY = f"""WITH {_VALID},
per_file AS (
  SELECT l.file_name, count(*)::BIGINT AS lines, count(v.line_no)::BIGINT AS valid_lines
  FROM review_lines l LEFT JOIN valid v ON v.file_name = l.file_name AND v.line_no = l.line_no
  GROUP BY l.file_name
)
SELECT f.file_name, f.tick::BIGINT AS tick, coalesce(p.lines, 0)::BIGINT AS lines,
       coalesce(p.valid_lines, 0)::BIGINT AS valid_lines, coalesce(p.lines - p.valid_lines, 0)::BIGINT AS invalid_lines
FROM feed_files f LEFT JOIN per_file p USING (file_name)"""

BATCH_KEY_SUMMARY = f"{_WITH_TICKS} SELECT * FROM tick_summary"

BATCH_TOTAL_REVIEWS = f"{_WITH_TICKS} SELECT tick, total_reviews FROM tick_totals"

BATCH_DISTINCT_KEYS = f"{_WITH_TICKS} SELECT tick, keys FROM tick_totals"

BATCH_TOTALS = f"{_WITH_TICKS} SELECT tick, total_reviews, keys FROM tick_totals"

BATCH_MEAN_REVIEWS_PER_KEY = f"{_WITH_TICKS} SELECT tick, total_reviews // keys AS threshold FROM tick_totals"

BATCH_ATTACH_THRESHOLD = f"""{_WITH_TICKS}
SELECT s.*, t.total_reviews // t.keys AS threshold FROM tick_summary s JOIN tick_totals t USING (tick)"""

BATCH_QUALIFIED_KEYS = f"""{_WITH_TICKS}
SELECT s.*, s.net_points::DOUBLE / s.reviews::DOUBLE AS avg_points
FROM tick_summary s JOIN tick_totals t USING (tick)
WHERE s.reviews >= t.total_reviews // t.keys AND s.neg_reviews::DOUBLE / s.reviews::DOUBLE * 100 < 10"""

BATCH_SORT_BY_VOLUME = f"""{_WITH_TICKS}
SELECT *, row_number() OVER (PARTITION BY tick ORDER BY reviews DESC, cuisine ASC NULLS FIRST)::BIGINT AS rank
FROM tick_summary"""

BATCH_SORT_BY_SCORE = f"{_WITH_TICKS}, {_ranked('tick', 'tick_summary', None)}"

BATCH_TOP_K = f"{_WITH_TICKS}, {_ranked('tick', 'tick_summary', 10)}"


def window_summary_sql(size: int, slide: int) -> str:
    """Per-cuisine sums over windows of ``size`` ticks ending every ``slide`` ticks (CTE ``window_summary``)."""
    return f"""
ends AS (SELECT e AS window_end FROM range(0, (SELECT max(tick) FROM feed_files) + 1) r(e) WHERE (e + 1) % {slide} = 0),
window_summary AS (
  SELECT e.window_end, s.cuisine, sum(s.reviews)::BIGINT AS reviews, sum(s.neg_reviews)::BIGINT AS neg_reviews,
         sum(s.net_points)::BIGINT AS net_points
  FROM ends e JOIN tick_summary s ON s.tick BETWEEN greatest(0, e.window_end - {size - 1}) AND e.window_end
  GROUP BY 1, 2
)"""


def window_leaderboard_sql(size: int, slide: int, k: int | None = 10) -> str:
    return f"{_WITH_TICKS}, {window_summary_sql(size, slide)}, {_ranked('window_end', 'window_summary', k)}"


TUMBLING_WINDOW = f"{_WITH_TICKS}, {window_summary_sql(4, 4)} SELECT * FROM window_summary"

SLIDING_WINDOW = f"{_WITH_TICKS}, {window_summary_sql(4, 2)} SELECT * FROM window_summary"

WINDOW_LEADERBOARD_BACKFILL = window_leaderboard_sql(4, 4)

def _board(points: str) -> str:
    """The static leaderboard over the CTE ``valid``, with net points of the type ``points``."""
    return f"""
summary AS (
  SELECT 0 AS scope, cuisine, count(*)::BIGINT AS reviews,
         count_if(coalesce(evaluation = 'Negative', false))::BIGINT AS neg_reviews,
         sum(CASE WHEN coalesce(evaluation = 'Negative', false) THEN -points ELSE points END)::{points} AS net_points
  FROM valid GROUP BY cuisine
),
thr AS (SELECT sum(reviews)::DOUBLE / count(*)::DOUBLE AS threshold FROM summary),
ranked AS (
  SELECT s.cuisine, s.reviews, s.neg_reviews, s.net_points, s.net_points::DOUBLE / s.reviews::DOUBLE AS avg_points,
         row_number() OVER (ORDER BY s.net_points::DOUBLE / s.reviews::DOUBLE DESC, s.reviews DESC, s.cuisine ASC NULLS FIRST)::BIGINT AS rank
  FROM summary s, thr
  WHERE s.reviews >= thr.threshold AND s.neg_reviews::DOUBLE / s.reviews::DOUBLE * 100 < 10
)
SELECT * FROM ranked WHERE rank <= 10"""


LEADERBOARD_FROM_LINES = f"WITH {_VALID}, {_board('BIGINT')}"

FRACTIONAL_POINTS_LEADERBOARD = f"WITH {valid_reviews_cte(fractions=True)}, {_board('DOUBLE')}"
