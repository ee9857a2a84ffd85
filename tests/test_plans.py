"""Physical plans: one shuffle for the flagship, none for in-place routing, no Python in either."""

import re

from scoreroute.plans import messages


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf001):
    df = messages.build_messages(messages.read_scores(spark, sf001), messages.rules_of(spark, sf001))
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    # One shuffle of the items, on the entity id; the only other exchange reduces the small rule table.
    assert plan.count("Exchange hashpartitioning(epk_id") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "calibrated_score_array" in optimized and "scored_at" not in optimized


def test_route_in_place_has_no_shuffle(spark, sf001):
    df = messages.route_in_place(spark, sf001)
    plan = plan_text(df)
    # The rules are gathered in a subquery, whose lines hang off the projection by a colon.
    scores = [line for line in plan.splitlines() if line.strip() and not line.lstrip().startswith(":")]
    assert [re.sub(r"^[\s+-]*(\*\(\d+\) )?", "", line).split()[0] for line in scores] == ["AdaptiveSparkPlan", "Project", "FileScan"]
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
