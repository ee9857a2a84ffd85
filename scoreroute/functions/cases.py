"""Routing written as CASE branches, for a handful of rules.

A branch is ``(key, target)`` or ``(keys, target)``: exact equality for one key, membership for a
list. Branches are tried in order and the first match wins. Long chains make very large generated
code, so a real rule set should be a table routed with
:func:`scoreroute.operators.rules.route_by_rules`; :func:`rules_from_cases` turns branches into
such a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.schemas import RULE_SCHEMA, UNMATCHED_LABEL

Case = tuple[str | Sequence[str], str | None]


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def match_key(key: Column, keys: str | Sequence[str]) -> Column:
    """Exact, case-sensitive test of one key, or membership in a key list."""
    ks = _keys(keys)
    return key == F.lit(ks[0]) if len(ks) == 1 else key.isin(ks)


def label_with_cases(key: Column, cases: Sequence[Case], default: str | None = UNMATCHED_LABEL) -> Column:
    """Label from ordered branches; ``default`` when none matches (``None`` leaves NULL)."""
    fallback = F.lit(default).cast("string") if default is not None else F.lit(None).cast("string")
    expr = None
    for keys, target in cases:
        value = F.lit(target).cast("string")
        cond = match_key(key, keys)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return fallback
    return expr.otherwise(fallback)


def rules_from_cases(spark: SparkSession, cases: Sequence[Case], first_priority: int = 1) -> DataFrame:
    """A rule table from ordered branches: every key of branch ``i`` gets priority ``first_priority + i``."""
    rows = [(first_priority + i, k, target) for i, (keys, target) in enumerate(cases) for k in _keys(keys)]
    return spark.createDataFrame(rows, RULE_SCHEMA)
