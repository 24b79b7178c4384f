"""Loading feed lines into the archive, on made-up lines."""

import json
from datetime import datetime

from plateboard.plans import feed, feed_sql
from plateboard.plans.append import append_feed
from tests.sqlcheck import assert_same

ARCHIVE = (
    "review_id bigint, restaurant_id bigint, cuisine string, evaluation string, points bigint, posted_at timestamp, "
    "reviewer string, comment string, tags array<string>, place struct<city:string,area:string,zip:string>"
)


def _line(**changed):
    line = {
        "review_id": 1, "restaurant": {"id": 7, "place": {"city": "Tori", "area": None, "zip": 5}}, "cuisine": "Thai", "evaluation": None,
        "points": 3, "posted_at": "2026-05-04T06:00:00Z", "reviewer": 4, "tags": ["a", None],
    }
    return json.dumps(line | changed)


def test_each_review_enters_once_and_a_second_run_adds_nothing(spark, tmp_path):
    lines = [
        ("b", 1, _line(cuisine="later file of the tick")), ("a", 2, _line(cuisine="later line")), ("a", 1, _line()),
        ("a", 3, _line(review_id=2)),  # in the archive already
        ("a", 4, _line(review_id=3, tags=["x", 1], restaurant={"id": 8, "place": "Tori"})),
        ("a", 5, _line(review_id=4.0)), ("a", 6, _line(review_id=5, posted_at="2026-02-30T06:00:00Z")),
        ("a", 7, _line(review_id=6, restaurant="7")), ("a", 8, "{"), ("c", 1, _line(cuisine="earlier name, later tick")),
    ]
    spark.createDataFrame(lines, "file_name string, line_no bigint, value string").write.parquet(f"{tmp_path}/review_lines.parquet")
    spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "file_name string, tick int").write.parquet(f"{tmp_path}/feed_files.parquet")
    old = (2, 9, "Old", "Negative", 1, datetime(2025, 5, 1), None, None, None, None)
    spark.createDataFrame([old], ARCHIVE).write.parquet(f"{tmp_path}/archive")

    added = {r["review_id"]: r for r in append_feed(spark, str(tmp_path), f"{tmp_path}/archive", f"{tmp_path}/first").collect()}
    assert set(added) == {1, 3}
    assert added[1].asDict(recursive=True) == dict(
        review_id=1, restaurant_id=7, cuisine="Thai", evaluation=None, points=3, posted_at=datetime(2026, 5, 4, 6), reviewer=None,
        comment=None, tags=["a", None], place={"city": "Tori", "area": None, "zip": None},
    )
    assert added[3]["tags"] is None and added[3]["place"] is None
    aside = spark.read.parquet(f"{tmp_path}/first/parsed").where("status = 'invalid'")
    assert {(r["line_no"], bool(r["reason"])) for r in aside.collect()} == {(n, True) for n in (5, 6, 7, 8)}

    assert append_feed(spark, str(tmp_path), f"{tmp_path}/archive", f"{tmp_path}/second").count() == 0
    archive = {r["review_id"]: r for r in spark.read.parquet(f"{tmp_path}/archive").collect()}
    assert set(archive) == {1, 2, 3} and archive[2]["cuisine"] == "Old"


def test_fractional_points_match_sql(spark, tables_mid):
    assert_same(feed.fractional_points_leaderboard(spark, tables_mid), tables_mid, feed_sql.FRACTIONAL_POINTS_LEADERBOARD)


def test_points_may_be_any_finite_number(spark, tmp_path):
    points = ["1.5", "2e1", "-3", "1e999", '"4"', "true", "null"]
    lines = [("a", n, f'{{"cuisine": "Thai", "evaluation": "", "points": {p}}}') for n, p in enumerate(points)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, value string").write.parquet(f"{tmp_path}/review_lines.parquet")
    rows = feed.fractional_points_leaderboard(spark, str(tmp_path)).collect()
    assert [(r["reviews"], r["net_points"]) for r in rows] == [(3, 18.5)]
