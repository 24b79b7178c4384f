"""JSON-lines ingest: validate every feed line and turn it into a review.

A line is a valid review when its text, apart from surrounding white space,
is exactly one strict JSON object (double quotes, no trailing text) holding
the keys ``cuisine`` (string, number or null; a number becomes its text),
``evaluation`` (string or null) and ``points`` (an integer within 64 bits,
written without fraction or exponent).  Other keys are ignored.

Everything runs inside the JVM.  ``try_parse_json`` parses the line into a
VARIANT; it rejects single quotes, truncation, NaN, leading zeros and control
characters, and keeps the JSON type of each value, which is how booleans,
strings and fractions are told apart from integer points.

Spark's JSON readers stop at the end of the first value and ignore what
follows.  So the line is parsed as the first element of an array that an end
marker closes: if anything follows the object, the marker is not the second
element.  Only a line that does not pass is parsed again, to name its fault.

Invalid lines are not dropped silently: :func:`quarantine` lists them with
a reason, and :func:`require_valid` fails the job on the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON's white space: space, tab, carriage return, line feed.
JSON_WHITESPACE = " \t\r\n"

# Reasons given to invalid lines, checked in this order.
BLANK = "blank line"
NOT_JSON = "not strict JSON"
NOT_OBJECT = "not a JSON object"
TRAILING = "text after the JSON object"
MISSING_CUISINE = "cuisine missing"
MISSING_EVALUATION = "evaluation missing"
MISSING_POINTS = "points missing"
BAD_CUISINE = "cuisine is not a string, number or null"
BAD_EVALUATION = "evaluation is not a string or null"
BAD_POINTS = "points is not a 64-bit integer"
NOT_FINITE = "points is not a finite number"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_PATTERN = r"^(BIGINT|INT|SMALLINT|TINYINT|FLOAT|DOUBLE|DECIMAL[(].*[)])$"
#: A number given as the cuisine, as it is written in the line.
_NUMBER_TEXT = r'"cuisine"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)'
_END = "end of line"
# A time is taken when it is written as UTC, with 'Z' or '+00:00' at its end; seconds may be left out.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|\+00:00)$"
#: JSON types, as Spark names them, of the fields that :func:`line_field` reads as each SQL type.
_FIELD_TYPES = {"string": ("STRING",), "bigint": _INTEGER_TYPES, "array<string>": ("ARRAY<STRING>", "ARRAY<VOID>")}


def _field_type(field: str) -> Column:
    """JSON type of a top-level field: null if the key is missing, VOID for JSON null."""
    return F.expr(f"schema_of_variant(variant_get(_v, '$[0].{field}'))")


def line_field(path: str, sql_type: str = "string") -> Column:
    """For the ``fields`` of :func:`parse_lines`: a field of the line, null where missing or not of ``sql_type``."""
    typed = F.expr(f"schema_of_variant(variant_get(_v, '$[0].{path}'))").isin(*_FIELD_TYPES[sql_type])
    return F.when(typed, F.expr(f"variant_get(_v, '$[0].{path}', '{sql_type}')"))


def restaurant_id() -> Column:
    """For the ``fields`` of :func:`parse_lines`: the id in the line's restaurant object."""
    return line_field("restaurant.id", "bigint")


def utc_time(text: Column) -> Column:
    """The timestamp that ISO-8601 text in UTC stands for; null for other text and impossible times."""
    with_seconds = F.regexp_replace(text, r"^(.{16})(Z|\+00:00)$", "$1:00$2")
    return F.when(text.rlike(ISO_UTC), F.try_to_timestamp(F.regexp_replace(with_seconds, "Z$", "+00:00"))).cast("timestamp")


def _reason(fractions: bool) -> Column:
    """The first fault of a line, null if it has none; one SQL text, since streams build it anew for every batch."""
    # A line that holds the marker itself could close the array early; the marker then stands in it twice.
    alone = f"(not contains(_t, '{_END}') or variant_get(_v, '$[2]') is null and json_array_length(concat('[', _t, ']')) = 1)"
    closed = f"(coalesce(try_variant_get(_v, '$[1]', 'string') = '{_END}', false) and {alone})"
    if fractions:
        good_points = f"_pt rlike '{_NUMBER_PATTERN}' and abs(try_variant_get(_v, '$[0].points', 'double')) < double('infinity')"
    else:
        good_points = f"_pt in {_INTEGER_TYPES}"
    return F.expr(f"""case
        when _t = '' then '{BLANK}'
        when not {closed} and try_parse_json(_t) is null then '{NOT_JSON}'
        when not startswith(_t, '{{') then '{NOT_OBJECT}'
        when not {closed} then '{TRAILING}'
        when _ct is null then '{MISSING_CUISINE}'
        when _et is null then '{MISSING_EVALUATION}'
        when _pt is null then '{MISSING_POINTS}'
        when not (_ct in ('STRING', 'VOID') or _ct rlike '{_NUMBER_PATTERN}') then '{BAD_CUISINE}'
        when not _et in ('STRING', 'VOID') then '{BAD_EVALUATION}'
        when not ({good_points}) then '{NOT_FINITE if fractions else BAD_POINTS}'
        end""")


def parse_lines(
    lines: DataFrame, value: str = "value", fields: dict[str, Column] | None = None, required: tuple[str, ...] = (), fractions: bool = False
) -> DataFrame:
    """Every input row, plus ``cuisine``, ``evaluation``, ``points`` and ``reason``.

    ``reason`` is null for a valid line; the three review fields are null for
    an invalid one.  No row is added or removed, so the valid and invalid
    lines together are exactly the input.  ``fields`` names further columns to
    return, made with :func:`line_field`; a line without one of the
    ``required`` ones is invalid.  With ``fractions``, points may be any finite
    number and are returned as doubles.

    Of a key given twice in an object the last counts.  Spark rejects such lines
    unless the session allows them, so this turns that setting on in the session.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    base, fields = lines.columns, fields or {}
    missing = [F.when(F.col(f"_f_{name}").isNull(), F.lit(f"{name} missing or invalid")) for name in required]
    staged = (
        lines.withColumn("_t", F.btrim(F.col(value), F.lit(JSON_WHITESPACE)))
        .withColumn("_v", F.try_parse_json(F.concat(F.lit("["), "_t", F.lit(f',"{_END}"]'))))
        .withColumns({"_ct": _field_type("cuisine"), "_et": _field_type("evaluation"), "_pt": _field_type("points")})
        .withColumns({f"_f_{name}": field for name, field in fields.items()})
        .withColumn("reason", F.coalesce(_reason(fractions), *missing))
    )
    ok = F.col("reason").isNull()
    # A number keeps the text it has in the line, unless other numbers bear the same name in nested objects.
    written = F.array_distinct(F.regexp_extract_all("_t", F.lit(_NUMBER_TEXT), F.lit(1)))
    cuisine = F.expr("variant_get(_v, '$[0].cuisine', 'string')")
    found = [
        F.when(ok & F.col("_ct").rlike(_NUMBER_PATTERN), F.when(F.size(written) == 1, written[0]).otherwise(cuisine))
        .when(ok, cuisine).alias("cuisine"),
        F.when(ok, F.expr("variant_get(_v, '$[0].evaluation', 'string')")).alias("evaluation"),
        F.when(ok, F.expr(f"variant_get(_v, '$[0].points', '{'double' if fractions else 'bigint'}')")).alias("points"),
        *[F.when(ok, F.col(f"_f_{name}")).alias(name) for name in fields],
        F.col("reason"),
    ]
    # The parsed fields leave through a one-row generator.  Catalyst pushes a
    # later filter on ``reason`` through plain projections by inlining their
    # expressions, which would parse each line again inside the filter; it
    # cannot push a filter on generated columns below the generator, so every
    # line is parsed exactly once whatever the caller filters on.
    return staged.select(*base, F.inline(F.array(F.struct(*found))))


def valid_reviews(parsed: DataFrame) -> DataFrame:
    """The valid lines of :func:`parse_lines`, without the reason column."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def quarantine(parsed: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no", "value")) -> DataFrame:
    """The invalid lines of :func:`parse_lines` with their raw text and a reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")


def require_valid(parsed: DataFrame) -> DataFrame:
    """Valid reviews, or a failed job that names an invalid line's file and line number.

    The check sits in a filter whose value is used, so Catalyst cannot prune
    it away; the query fails on the first invalid line any task meets.
    """
    line_no = F.col("line_no").cast("string") if "line_no" in parsed.columns else F.lit(None)
    msg = F.concat(
        F.lit("invalid feed line "),
        F.coalesce(F.col("file_name"), F.lit("?")),
        F.lit(":"),
        F.coalesce(line_no, F.lit("?")),
        F.lit(" ("),
        F.col("reason"),
        F.lit(")"),
    )
    checked = parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(msg)))
    return checked.drop("reason")
