"""Parse raw JSON score lines under the declared schema and set aside the lines that fail.

A valid line is one JSON object whose ``epk_id`` (if present) is a JSON integer in signed 64-bit
range or null, and whose ``calibrated_score_array`` (if present) is null or an object without
repeated keys whose values are numbers, null, or NaN / Infinity / -Infinity, bare or quoted.
Missing fields read as NULL and other fields are ignored. Blank lines are neither kept nor
quarantined.

Parsing runs in the JVM with ``from_json`` in permissive mode: Spark's JSON reader refuses quoted
ids, fractional ids, ids beyond 64 bits, lists or text where the map belongs, text scores and
truncated lines, and marks them in a corrupt-record column. Checks it does not make are added as
column expressions: the line must hold nothing after its closing brace; map keys must not repeat
(Spark keeps both copies, so the map's key set is smaller than its size); and non-finite scores
must use one of the three spellings above. Spark also reads ``+Infinity``, ``+INF`` and ``-INF``.
The spelling check runs only on lines that contain ``INF`` or ``+``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT_FIELD = "_corrupt_line"
PARSE_SCHEMA = f"epk_id BIGINT, calibrated_score_array MAP<STRING, DOUBLE>, {CORRUPT_FIELD} STRING"
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

# Reasons a line is set aside.
REASON_NOT_OBJECT = "not_a_json_object"
REASON_MALFORMED = "malformed_json"
REASON_SCHEMA = "schema_mismatch"
REASON_REPEATED_KEY = "repeated_map_key"


# A JSON string literal (possessive, so long strings do not grow the regex stack).
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
# Non-finite spellings Spark accepts bare but the line rules do not.
_BARE_ODD_NON_FINITE = r"(^|[^A-Za-z0-9_])([+-]?INF|\+Infinity|\+NaN)"
# Text of a score value once Spark has read it as a string: a number, or an allowed non-finite
# spelling (quoted values keep their text; bare non-finite values come back quoted).
_SCORE_TEXT_OK = r'^(-?[0-9].*|NaN|Infinity|-Infinity|"NaN"|"Infinity"|"-Infinity")$'


def _odd_non_finite(line: Column) -> Column:
    """True when a score uses a non-finite spelling other than NaN, Infinity or -Infinity."""
    bare = F.regexp_like(F.regexp_replace(line, _STRING_LITERAL, '""'), F.lit(_BARE_ODD_NON_FINITE))
    as_text = F.from_json(line, "calibrated_score_array MAP<STRING, STRING>").getField("calibrated_score_array")
    quoted = F.exists(F.map_values(as_text), lambda v: v.isNotNull() & ~F.regexp_like(v, F.lit(_SCORE_TEXT_OK)))
    return F.coalesce(bare | quoted, F.lit(False))


def _is_blank(line: Column) -> Column:
    return line.isNull() | F.regexp_like(line, F.lit(r"^(?U:\s)*$"))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_blank``, ``_parsed`` (struct of the typed fields) and ``_reason`` (NULL when valid)."""
    line = F.col(line_col)
    parsed = F.from_json(line, PARSE_SCHEMA, PARSE_OPTIONS)
    # In an array, a line holding more than one value makes several elements, and wrapped as a
    # field's value, brackets or braces after the object break the wrapping object.
    alone = F.size(F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>")) == 1
    wrapped = F.from_json(F.concat(F.lit('{"w":'), line, F.lit("}")), f"w STRING, {CORRUPT_FIELD} STRING", PARSE_OPTIONS)
    body = F.regexp_replace(line, r"^\s+|\s+$", "")
    scores = F.col("_parsed.calibrated_score_array")
    reason = (
        F.when(~(body.startswith("{") & body.endswith("}")), F.lit(REASON_NOT_OBJECT))
        .when(F.col("_parsed").isNull(), F.lit(REASON_MALFORMED))
        .when(
            F.col(f"_parsed.{CORRUPT_FIELD}").isNotNull(),
            F.when(F.get_json_object(line, "$").isNull(), F.lit(REASON_MALFORMED)).otherwise(F.lit(REASON_SCHEMA)),
        )
        .when(~F.coalesce(alone, F.lit(False)) | wrapped[CORRUPT_FIELD].isNotNull(), F.lit(REASON_MALFORMED))
        .when(F.size(F.array_distinct(F.map_keys(scores))) < F.size(scores), F.lit(REASON_REPEATED_KEY))
        .when((line.contains("INF") | line.contains("+")) & _odd_non_finite(line), F.lit(REASON_SCHEMA))
    )
    return (
        lines.withColumn("_blank", _is_blank(line))
        .withColumn("_parsed", parsed)
        .withColumn("_reason", F.when(~F.col("_blank"), reason))
    )


def parse_score_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed score rows of the valid lines: ``keep`` columns, then ``epk_id`` and the map in written order."""
    classified = classify_lines(lines, line_col)
    return classified.where(~F.col("_blank") & F.col("_reason").isNull()).select(
        *keep,
        F.col("_parsed.epk_id").alias("epk_id"),
        F.col("_parsed.calibrated_score_array").alias("calibrated_score_array"),
    )


def quarantine_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id", "file_name")) -> DataFrame:
    """Invalid non-blank lines with their origin, the line unchanged, and the reason."""
    classified = classify_lines(lines, line_col)
    return classified.where(~F.col("_blank") & F.col("_reason").isNotNull()).select(
        *keep, F.col(line_col), F.col("_reason").alias("reason")
    )
