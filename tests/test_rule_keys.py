"""Shortened rule tables against trying all tables, and misspelled keys against comparing all pairs."""

import itertools
import random

import pytest

from scoreroute.operators.prefixes import shortest_rules
from scoreroute.operators.rules import route_by_rules
from scoreroute.operators.spelling import SHORT, near_keys
from scoreroute.plans import reports
from scoreroute.plans.messages import rules_of


def answer(rules, key):
    """The label that ``{(pattern, is_prefix): (from_key, system_name)}`` gives a key."""
    fits = [(not is_prefix, len(p), a) for (p, is_prefix), a in rules.items() if (key.startswith(p) if is_prefix else key == p)]
    if not fits:
        return ""
    from_key, name = max(fits, key=lambda f: f[:2])[2]
    return key.rsplit(".", 1)[-1] if from_key else name


def fewest(labels):
    """Size of the smallest table, by trying every choice of prefix rules."""
    prefixes = sorted({k[: i + 1] for k in labels for i, c in enumerate(k) if c == "."} | {""})
    answers = [None, (True, None), *((False, v) for v in set(labels.values()))]
    best = len(labels)
    for choice in itertools.product(answers, repeat=len(prefixes)):
        rules = {(p, True): a for p, a in zip(prefixes, choice) if a}
        if len(rules) < best:
            best = min(best, len(rules) + sum(answer(rules, k) != v for k, v in labels.items()))
    return best


def table(df):
    rows = df.collect()
    rules = {(r.pattern, r.is_prefix): (r.from_key, r.system_name) for r in rows}
    assert len(rules) == len(rows) and all(p == "" or p[-1] == "." for p, is_prefix in rules if is_prefix)
    return rules


@pytest.mark.parametrize("seed", range(4))
def test_no_smaller_table_exists(spark, seed):
    rng = random.Random(seed)
    keys = {rng.choice(["", "a.", "a.b.", "c.", "a.b.d."]) + rng.choice(["x", "y", "z", "", "w"]) for _ in range(14)}
    labels = {k: rng.choice([k.rsplit(".", 1)[-1], "x", "", None]) for k in sorted(keys)}
    rules = table(shortest_rules(spark.createDataFrame(list(labels.items()), "intent string, system_name string")))
    assert {k: answer(rules, k) for k in labels} == labels and len(rules) == fewest(labels)


def test_short_table_routes_every_known_key(spark, sf001):
    rules = table(reports.rule_prefixes(spark, sf001))
    full = rules_of(spark, sf001)
    known = reports.explode_scores(spark, sf001).select("intent").union(full.where("intent is not null").select("intent")).distinct()
    labels = {r.intent: r.system_name for r in route_by_rules(known, full).collect()}
    assert {k: answer(rules, k) for k in labels} == labels and len(rules) < full.count()
    assert shortest_rules(known.limit(0).selectExpr("intent", "intent as system_name")).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_keys_equal_all_pairs(spark):
    rng = random.Random(7)
    rule_keys = {"", "a", "ab", "é", "card_limit", "сard_limit"} | {"".join(rng.choice("abc.é𝔘") for _ in range(n)) for n in (3, 4, 5, 9, SHORT - 1, SHORT, SHORT + 1, SHORT + 2, 90, 300)}
    keys = set()
    for key in sorted(rule_keys) * 12:
        text = list(key)
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "x"])
        keys.add("".join(text))
    got = near_keys(spark.createDataFrame([(k,) for k in keys], "intent string"), spark.createDataFrame([(k,) for k in rule_keys], "rule_intent string"))
    want = {(k, r, n) for k in keys for r in rule_keys if abs(len(k) - len(r)) < 3 and 1 <= (n := edits(k, r)) <= 2}
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want) > 50


def test_misspelled_intents_count_their_items(spark, sf001):
    unmatched = {r.intent: r.n_items for r in reports.unmatched_intents(spark, sf001).select("intent", "n_items").collect()}
    rule_keys = {r.intent for r in rules_of(spark, sf001).where("intent is not null").collect()}
    rows = reports.misspelled_intents(spark, sf001).collect()
    assert rows and all(r.n_items == unmatched[r.intent] and r.rule_intent in rule_keys and edits(r.intent, r.rule_intent) == r.n_edits for r in rows)
