"""Raw JSON score lines: Spark's parse and quarantine agree with a strict Python parser."""

import json
import os

from pyspark.sql import functions as F

from scoreroute.sources.json_lines import classify_lines, parse_score_lines, quarantine_lines

INT64 = (-(2**63), 2**63 - 1)
NON_FINITE = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}


class JsonObject(list):
    """A parsed JSON object as its (key, value) pairs in written order, repeats kept."""


def strict_parse(line):
    """Return 'blank', None (invalid) or (epk_id, [(key, value), ...]) per the line rules."""
    if line is None or line.strip() == "":
        return "blank"
    try:
        obj = json.loads(line, object_pairs_hook=JsonObject)
    except ValueError:
        return None
    if not isinstance(obj, JsonObject):
        return None
    fields = dict(obj)
    epk = fields.get("epk_id")
    if epk is not None and (isinstance(epk, bool) or not isinstance(epk, int) or not INT64[0] <= epk <= INT64[1]):
        return None
    scores = fields.get("calibrated_score_array")
    if scores is None:
        return epk, None
    if not isinstance(scores, JsonObject) or len({k for k, _ in scores}) != len(scores):
        return None
    out = []
    for k, v in scores:
        if v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)):
            out.append((k, None if v is None else float(v)))
        elif isinstance(v, str) and v in NON_FINITE:
            out.append((k, NON_FINITE[v]))
        else:
            return None
    return epk, out


def canon(entries):
    if entries is None:
        return None
    return [(k, "NaN" if v != v else v) for k, v in entries]


def check_lines(spark, lines_df):
    rows = lines_df.collect()
    expected = {r["line_id"]: strict_parse(r["line"]) for r in rows}
    parsed = parse_score_lines(lines_df).select(
        "line_id", "epk_id", F.map_entries("calibrated_score_array").alias("e")
    )
    got = {r["line_id"]: (r["epk_id"], canon(None if r["e"] is None else [(x["key"], x["value"]) for x in r["e"]])) for r in parsed.collect()}
    want_valid = {i: (v[0], canon(v[1])) for i, v in expected.items() if v not in ("blank", None)}
    assert got == want_valid
    bad = {r["line_id"] for r in quarantine_lines(lines_df).collect()}
    assert bad == {i for i, v in expected.items() if v is None}
    blank = {i for i, v in expected.items() if v == "blank"}
    assert len(got) + len(bad) + len(blank) == len(rows)


def test_given_lines(spark):
    for sub in ("sf0.01", "odd"):
        lines = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], sub, "raw_score_lines.parquet"))
        check_lines(spark, lines)


# Lines below are made up for the test, including the deliberately broken ones.
ODD_LINES = [
    '{"epk_id": 1, "calibrated_score_array": {"a": 1.5, "b": NaN}}',
    '{"epk_id": "2", "calibrated_score_array": {"a": 1.5}}',
    '{"epk_id": 9223372036854775808, "calibrated_score_array": {"a": 1}}',
    '{"epk_id": 9223372036854775807, "calibrated_score_array": {"a": "Infinity", "b": "-Infinity", "c": "NaN"}}',
    '{"epk_id": 4, "calibrated_score_array": [{"a": 1}]}',
    '{"epk_id": 5, "calibrated_score_array": {"a": "high"}}',
    '{"epk_id": 6, "calibrated_score_array": {"a": 1, "a": 2}}',
    '{"epk_id": 7, "calibrated_score_array": {"a": 1',
    '{"calibrated_score_array": null}',
    '{"epk_id": null, "extra": [1, 2]}',
    "[1, 2]",
    "42",
    "   ",
    "",
    '{"epk_id": 8.5, "calibrated_score_array": {}}',
    '{"epk_id": 9, "calibrated_score_array": {"a": Infinity, "b": -Infinity}}',
    '{"epk_id": 10, "calibrated_score_array": {"a": true}}',
    '{"epk_id": 11} trailing',
    '{"epk_id": 12, "calibrated_score_array": {"": 3.5, "c\\u0301": 1}}',
    "{'epk_id': 13}",
    '{"epk_id": 14, "calibrated_score_array": {"a": +Infinity}}',
    '{"epk_id": 15, "calibrated_score_array": {"a": +INF, "b": 1.0}}',
    '{"epk_id": 16, "calibrated_score_array": {"a": -INF}}',
    '{"epk_id": 17, "calibrated_score_array": {"a": "+INF"}}',
    '{"epk_id": 18, "calibrated_score_array": {"x+INF": 2.0, "y": 1e+5, "z": "-Infinity"}}',
    '{"epk_id": 19, "calibrated_score_array": {"note: +Infinity": 1E-3}}',
]


def test_odd_lines(spark):
    df = spark.createDataFrame([(i, "f", l) for i, l in enumerate(ODD_LINES)], "line_id long, file_name string, line string")
    check_lines(spark, df)
    reasons = {r["line_id"]: r["_reason"] for r in classify_lines(df).collect()}
    assert reasons[6] == "repeated_map_key" and reasons[11] == "not_a_json_object" and reasons[0] is None


def test_messages_from_lines_match_python_parse(spark, sf001):
    from pyspark.sql import functions as F

    from scoreroute.plans.ingest import intent_messages_from_json_lines
    from scoreroute.plans.messages import build_messages, rules_of
    from tests.compare import spark_rows

    lines = spark.read.parquet(os.path.join(sf001, "raw_score_lines.parquet")).collect()
    parsed = [strict_parse(r["line"]) for r in lines]
    rows = [(p[0], None if p[1] is None else [k for k, _ in p[1]], None if p[1] is None else [v for _, v in p[1]])
            for p in parsed if p not in ("blank", None)]
    df = spark.createDataFrame(rows, "epk_id bigint, keys array<string>, vals array<double>")
    scores = df.select("epk_id", F.when(F.col("keys").isNotNull(), F.map_from_arrays("keys", "vals")).alias("calibrated_score_array"))
    want = build_messages(scores, rules_of(spark, sf001))
    got = intent_messages_from_json_lines(spark, sf001)
    cols = ["message_id", "key", "data"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_text_after_the_object_is_quarantined(spark):
    # Made-up damaged lines: something follows the object, or the line holds only white space.
    bad = ['{"epk_id": 1}}', '{"epk_id": 1} junk }', '{"epk_id": 1} {"epk_id": 2}', '{"epk_id": 1}] junk }', '{"epk_id": 1}, {"epk_id": 2}']
    blank = [" ", "　 \t", ""]
    good = ['{"epk_id": 1}', ' {"epk_id": 2, "note": "a } b ] {"} ']
    lines = spark.createDataFrame([(i, "f", x) for i, x in enumerate([*bad, *blank, *good])], "line_id long, file_name string, line string")
    assert sorted(r.line for r in quarantine_lines(lines).collect()) == sorted(bad)
    assert sorted(r.epk_id for r in parse_score_lines(lines).collect()) == [1, 2]
