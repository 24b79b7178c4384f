"""DuckDB SQL stating what each watermark delay costs the hourly boards."""

from plateboard.plans import feed_sql

_BOARD = """
  SELECT *, row_number() OVER (PARTITION BY delay, hour ORDER BY net / reviews::DOUBLE DESC, reviews DESC, cuisine NULLS FIRST) AS rank
  FROM (SELECT *, sum(reviews) OVER (PARTITION BY delay, hour) // count(*) OVER (PARTITION BY delay, hour) AS threshold FROM {sums})
  WHERE reviews >= threshold AND negatives / reviews::DOUBLE * 100 < 10
  QUALIFY rank <= 10"""

_SUMS = """
  SELECT delay, hour, cuisine, count(*)::BIGINT AS reviews, count_if(neg)::BIGINT AS negatives,
         sum(CASE WHEN neg THEN -points ELSE points END)::BIGINT AS net
  FROM judged {where} GROUP BY ALL"""

# Every review is judged once for each delay against the latest posting time of all earlier ticks.
LATE_DATA_COST = f"""
WITH {feed_sql.valid_reviews_cte()},
posted AS (
  SELECT tick, cuisine, neg, points, CAST(regexp_replace(posted_text, 'Z$', '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS posted_at
  FROM reviews
  WHERE regexp_matches(coalesce(posted_text, ''), '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z$')
),
delays AS (SELECT unnest([0, 15, 30, 60, 120, 360, 720, 1440, 2880])::BIGINT AS delay),
ticks AS (
  SELECT tick, max(max(posted_at)) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM posted GROUP BY tick
),
judged AS (
  SELECT delay, date_trunc('hour', posted_at) AS hour, cuisine, neg, points,
         latest IS NULL OR date_trunc('hour', posted_at) + INTERVAL 1 HOUR > latest - to_minutes(delay) AS keep
  FROM posted JOIN ticks USING (tick), delays
),
kept_sums AS ({_SUMS.format(where="WHERE keep")}),
all_sums AS ({_SUMS.format(where="")}),
kept_board AS ({_BOARD.format(sums="kept_sums")}),
full_board AS ({_BOARD.format(sums="all_sums")}),
differing AS (
  (SELECT * EXCLUDE (threshold) FROM kept_board EXCEPT SELECT * EXCLUDE (threshold) FROM full_board)
  UNION ALL (SELECT * EXCLUDE (threshold) FROM full_board EXCEPT SELECT * EXCLUDE (threshold) FROM kept_board)
),
changed AS (SELECT delay, count(DISTINCT hour)::BIGINT AS changed_windows FROM differing GROUP BY delay)
SELECT delay AS delay_minutes, count_if(keep)::BIGINT AS kept, count_if(NOT keep)::BIGINT AS dropped,
       coalesce(any_value(changed_windows), 0) AS changed_windows
FROM judged LEFT JOIN changed USING (delay) GROUP BY delay"""
