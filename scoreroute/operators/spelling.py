"""Pair keys with rule keys that are one or two edits away, without comparing all pairs.

An edit inserts, deletes or replaces one character. Two texts within two edits become equal when at most two characters are deleted from
each, so short rule keys are indexed under all such remainders. For a long key these would be too many. It is cut in three parts
instead: two edits leave one part whole, moved by two places at most. Pairs found in either index are then measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rule keys up to this length are indexed by deletions: some 1,200 remainders for the longest.
SHORT = 48


def remainders(keys: DataFrame, key: str) -> DataFrame:
    """``key, remainder``: hashes of what is left of a key after deleting up to two characters."""
    delete = "transform(sequence(0, char_length({0})), i -> concat(substring({0}, 1, i - 1), substring({0}, i + 1)))"
    once = keys.withColumn("_once", F.expr(delete.format(f"`{key}`")))
    twice = F.expr(f"array_distinct(flatten(transform(_once, v -> {delete.format('v')})))")
    return once.select(key, F.explode(F.transform(twice, lambda v: F.xxhash64(v))).alias("remainder")).distinct()


def near_keys(keys: DataFrame, rule_keys: DataFrame) -> DataFrame:
    """``intent, rule_intent, n_edits`` for every pair at one or two edits.

    ``keys`` (``intent``) and ``rule_keys`` (``rule_intent``) hold distinct non-NULL texts. Characters are Unicode code points and nothing is normalised.
    """
    size, rule_size = F.char_length("intent"), F.char_length("rule_intent")
    short = remainders(keys.where(size <= SHORT + 2), "intent").join(remainders(rule_keys.where(rule_size <= SHORT), "rule_intent"), "remainder")

    bounds = "substring({0}, part * size div 3 + 1 + {1}, (part + 1) * size div 3 - part * size div 3) as piece"
    parts = rule_keys.where(rule_size > SHORT).withColumn("size", rule_size).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(2))))
    parts = parts.selectExpr("rule_intent", "size", "part", bounds.format("rule_intent", 0))
    places = keys.where(size >= SHORT - 1).withColumn("size", F.explode(F.sequence(size - 2, size + 2))).where(F.col("size") > SHORT)
    places = places.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(2)))).withColumn("shift", F.explode(F.sequence(F.lit(-2), F.lit(2))))
    places = places.where("part * size div 3 + 1 + shift > 0").selectExpr("intent", "size", "part", bounds.format("intent", "shift"))
    long = places.join(parts, ["size", "part", "piece"])

    pairs = short.select("intent", "rule_intent").unionByName(long.select("intent", "rule_intent")).distinct()
    return pairs.withColumn("n_edits", F.levenshtein("intent", "rule_intent", 2)).where("n_edits between 1 and 2")
