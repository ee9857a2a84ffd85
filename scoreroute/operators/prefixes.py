"""Shorten a rule table: general rules for dotted prefixes, and exceptions where they fail.

A rule fits one key exactly, or all keys that begin with a prefix ending in a dot (the empty prefix fits every key). It gives a fixed
label or the key's text after its last dot. An exact rule goes before prefix rules, a longer prefix before a shorter one.

The prefixes form a tree. Every key votes, at its own prefix, for the answers that give its label. Every prefix passes on, as one vote
each, the answers that most of its keys and children want: an answer inherited from above costs nothing extra below exactly when it
is one of these. So the fewest rules follow level by level, first up the tree and then down again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreroute.schemas import UNMATCHED_LABEL
from scoreroute.storage import ensure_checkpoint_dir

ANSWER = ["from_key", "system_name"]


def prefixes_of(text: str) -> Column:
    """All prefixes of a text column that end in a dot, and the empty one, shortest first."""
    parts = F.split(F.col(text), r"\.", -1)
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), i), "."), F.lit("."))))


def prefix_tree(keys: DataFrame) -> DataFrame:
    """``node, parent, depth`` of the prefixes that matter: those with keys of their own or with several branches."""
    own = keys.select("node").distinct()
    steps = own.withColumn("path", prefixes_of("node")).select("node", F.posexplode("path").alias("at", "prefix"), "path")
    steps = steps.select("prefix", (F.col("prefix") == F.col("node")).alias("has_keys"), F.get("path", F.col("at") + 1).alias("branch"))
    forks = steps.groupBy("prefix").agg(F.bool_or("has_keys").alias("has_keys"), F.min("branch").alias("first"), F.max("branch").alias("last"))
    nodes = forks.where("has_keys or first <> last or prefix = ''").select(F.col("prefix").alias("node")).checkpoint()
    above = nodes.select("node", F.explode(prefixes_of("node")).alias("parent")).where("parent <> node")
    above = above.join(nodes.select(F.col("node").alias("parent")), "parent").groupBy("node")
    parents = above.agg(F.max_by("parent", F.length("parent")).alias("parent"), F.count(F.lit(1)).alias("depth"))
    return nodes.join(parents, "node", "left").select("node", "parent", F.coalesce("depth", F.lit(0)).alias("depth")).checkpoint()


def shortest_rules(labelled: DataFrame) -> DataFrame:
    """``pattern, is_prefix, from_key, system_name``: the fewest rules that label each distinct ``intent`` as ``system_name`` says.

    Keys that no rule fits get ``''``. Every level of the tree is a few joins and aggregations over its keys, and no prefix's keys are gathered.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    named = labelled.select("intent", F.col("system_name").alias("label"), F.element_at(prefixes_of("intent"), -1).alias("node"))
    keys = named.withColumn("rest", F.expr("substring(intent, char_length(node) + 1)")).checkpoint()
    tree = prefix_tree(keys)
    constant = keys.select("node", F.lit(False).alias("from_key"), F.col("label").alias("system_name"))
    votes = constant.unionByName(keys.where("label = rest").select("node", F.lit(True).alias("from_key"), F.lit(None).cast("string").alias("system_name")))
    votes = votes.join(tree, "node").checkpoint()

    wanted = {}
    for depth in range(tree.agg(F.max("depth")).first()[0] or 0, -1, -1):
        here = votes.where(F.col("depth") == depth).select("node", *ANSWER)
        if depth + 1 in wanted:
            here = here.unionByName(wanted[depth + 1].join(tree, "node").select(F.col("parent").alias("node"), *ANSWER).join(tree.where(F.col("depth") == depth), "node", "left_semi"))
        counts = here.groupBy("node", *ANSWER).agg(F.count(F.lit(1)).alias("n"))
        most = counts.groupBy("node").agg(F.max("n").alias("n"))
        wanted[depth] = counts.join(most, ["node", "n"]).select("node", *ANSWER).checkpoint()

    inherited = tree.where("depth = 0").select("node", F.struct(F.lit(False).alias("from_key"), F.lit(UNMATCHED_LABEL).alias("system_name")).alias("given"))
    settled = []
    for depth in range(len(wanted)):
        answer = F.struct(*ANSWER)
        choice = wanted[depth].join(inherited, "node").groupBy("node", "given").agg(F.bool_or(answer.eqNullSafe(F.col("given"))).alias("fits"), F.min(answer).alias("best"))
        settled.append(choice.select("node", "fits", F.when(F.col("fits"), F.col("given")).otherwise(F.col("best")).alias("answer")).checkpoint())
        inherited = tree.join(settled[-1].select(F.col("node").alias("parent"), F.col("answer").alias("given")), "parent").select("node", "given")
    answers = reduce(DataFrame.unionByName, settled)

    general = answers.where("not fits").select(F.col("node").alias("pattern"), F.lit(True).alias("is_prefix"), "answer.from_key", "answer.system_name")
    given = F.when(F.col("answer.from_key"), F.col("rest")).otherwise(F.col("answer.system_name"))
    exceptions = keys.join(answers, "node").where(~given.eqNullSafe(F.col("label")))
    return general.unionByName(exceptions.select(F.col("intent").alias("pattern"), F.lit(False).alias("is_prefix"), F.lit(False).alias("from_key"), F.col("label").alias("system_name")))
