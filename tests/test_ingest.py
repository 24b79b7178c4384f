"""JSON-lines validation, checked line by line against a brute-force parser."""

import json

import pytest

from plateboard.sources.ingest import parse_lines, quarantine, valid_reviews

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


class Fraction(str):
    """A number with a fraction or exponent, kept as it is written."""


def _reject_constant(name):
    raise ValueError(name)


def brute_force(line: str):
    """Python's strict json module applied to one line; None when the line is invalid."""
    text = line.strip(" \t\r\n")
    if not text:
        return None
    try:
        obj = json.loads(text, parse_constant=_reject_constant, parse_float=Fraction)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not {"cuisine", "evaluation", "points"} <= obj.keys():
        return None
    c, e, p = obj["cuisine"], obj["evaluation"], obj["points"]
    if isinstance(c, bool) or not (c is None or isinstance(c, (str, int))):
        return None
    if e is not None and (not isinstance(e, str) or isinstance(e, Fraction)):
        return None
    if isinstance(p, bool) or not isinstance(p, int) or not INT64_MIN <= p <= INT64_MAX:
        return None
    return (str(c) if isinstance(c, int) else c, e, p)


# Made-up lines for the test: each kind of fault the feed can carry, plus valid edge cases.
ODD_LINES = [
    '{"cuisine": "Thai", "evaluation": "Negative", "points": 7}',
    '  {"cuisine": "Thai", "evaluation": "Negative", "points": 7}\t',
    '{"cuisine": "Caf\\u00e9", "evaluation": null, "points": -3}',
    '{"cuisine": 7, "evaluation": "Positive", "points": 0}',
    '{"cuisine": 7.50, "evaluation": "Positive", "points": 0}',
    '{"cuisine" : 1e5, "evaluation": "Positive", "points": 0}',
    '{"cuisine": 123456789012345678901234567890123456789012, "evaluation": "Positive", "points": 0}',
    '{"cuisine": null, "evaluation": "Positive", "points": 9223372036854775807}',
    '{"cuisine": "A", "evaluation": "Positive", "points": 9223372036854775808}',
    '{"cuisine": "A", "evaluation": "Positive", "points": 2.5}',
    '{"cuisine": "A", "evaluation": "Positive", "points": 1e3}',
    '{"cuisine": "A", "evaluation": "Positive", "points": "3"}',
    '{"cuisine": "A", "evaluation": "Positive", "points": true}',
    '{"cuisine": "A", "evaluation": "Positive", "points": null}',
    '{"cuisine": "A", "evaluation": 5, "points": 1}',
    '{"cuisine": true, "evaluation": "x", "points": 1}',
    '{"cuisine": ["A"], "evaluation": "x", "points": 1}',
    '{"cuisine": "A", "points": 1}',
    '{"evaluation": "x", "points": 1}',
    '{"cuisine": "A", "evaluation": "x"}',
    "{'cuisine': 'A', 'evaluation': 'x', 'points': 1}",
    '[{"cuisine": "A", "evaluation": "x", "points": 1}]',
    '{"cuisine": "A", "evaluation": "x", "points": 1} ##',
    '{"cuisine": "A", "evaluation": "x", "points": 1}]',
    '{"cuisine": "A", "evaluation": "x", "points": 1}] {}',
    '{"cuisine": "A", "evaluation": "x", "points": 1}} {"a": 1}',
    '{"cuisine": "A", "evaluation": "x", "points": 1}, {"b": 2}',
    '{"cuisine": "A", "evaluation": "x", "points": 1} {"b": 2}',
    '{"cuisine": "A", "evaluation": "x", "points": 1',
    '{"cuisine": "A", "evaluation": "x", "points": 01}',
    '{"cuisine": "A", "evaluation": "x", "points": 1, "n": NaN}',
    '{"cuisine": "A", "evaluation": "x", "points": 1, "src": {"x": [1, {"y": null}]}}',
    '{"cuisine": "A", "evaluation": "x", "points": 1, "src": {"a": 1, "a": 2}, "points": 4}',
    '{"cuisine": "end of line", "evaluation": "x", "points": 1}',
    '{"cuisine": "A", "evaluation": "x", "points": 1}, "end of line"',
    '{"cuisine": "A", "evaluation": "x", "points": 1}, "end of line"]',
    '{"cuisine": "A", "evaluation": "x", "points": 1}, "end of line"] end',
    "",
    "   ",
    "null",
    "7",
]


@pytest.fixture(scope="module")
def odd_frame(spark):
    rows = [("odd.jsonl", i + 1, v) for i, v in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def _compare(parsed_rows):
    mismatches = []
    for r in parsed_rows:
        want = brute_force(r["value"])
        got = None if r["reason"] is not None else (r["cuisine"], r["evaluation"], r["points"])
        if want != got:
            mismatches.append((r["file_name"], r["line_no"], r["value"][:120], want, got, r["reason"]))
    return mismatches


def test_odd_lines_match_brute_force(odd_frame):
    assert _compare(parse_lines(odd_frame).collect()) == []


def test_every_row_is_valid_or_quarantined(odd_frame):
    parsed = parse_lines(odd_frame)
    good = valid_reviews(parsed).select("file_name", "line_no").collect()
    bad = quarantine(parsed).select("file_name", "line_no").collect()
    assert len(good) + len(bad) == len(ODD_LINES)
    assert not set(good) & set(bad)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_feed_lines_match_brute_force(spark, scale):
    from tests.conftest import data_dir

    lines = spark.read.parquet(f"{data_dir()}/{scale}/review_lines.parquet")
    assert _compare(parse_lines(lines).collect()) == []
