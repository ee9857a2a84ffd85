"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule compares one measure of a text with a cutoff. Labelled documents are the holdout: for
every language, rule and cutoff, the good documents beyond the cutoff are counted, and an exact
binomial test asks whether the true share of good documents lost could still exceed the allowed
risk. The risk is divided over the rules, and the error level over all languages and rules
(Bonferroni). Cutoffs are tested from lenient to strict and testing stops at the first failure, so
the number of cutoffs needs no further correction. Among the certified cutoffs the one that best
separates the labelled bad documents from the good ones is used. A language with too few labels
has no certified cutoff, and its documents pass.

Everything runs as column expressions on Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from scoreroute.operators.joins import bounded_broadcast
from scoreroute.storage import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Grid steps of each rule's measure; a measure is cut off at TOP steps.
TOP = 1000
RULES = {
    "symbols": lambda: 100 * F.try_divide("n_symbols", "n_words"),
    "repeated_lines": lambda: 100 * F.try_divide("n_dup_lines", "n_lines"),
    "repeated_words": lambda: 100 * F.try_divide("n_repeat_words", "n_words"),
    "long_words": lambda: 10 * F.try_divide("word_chars", "n_words"),
    "capitals": lambda: 100 * F.try_divide("n_capitals", "word_chars"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def occurrences(text: Column, character_class: str) -> Column:
    return F.size(F.split(text, character_class)) - 1


def text_measures(docs: DataFrame, text_col: str = "text", window: int = 3) -> DataFrame:
    """``docs`` without its text, with the counts named in ``MEASURES``.

    ``n_repeat_words`` counts the words inside any ``window`` consecutive words that stand in the text
    twice or more. Windows are compared by 64-bit hashes; texts without a repeated window, most of
    them, skip the sort that finds where the repeats are.
    """
    others = [c for c in docs.columns if c != text_col and c not in MEASURES]
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(*others, text.alias("_text"), F.split(text, SPACES).alias("_parts"))
    words = split.select(*others, "_text", (F.size("_parts") - 1).alias("_spaces"), F.array_remove("_parts", "").alias("_words"))
    starts = F.slice("_words", 1, F.greatest(F.size("_words") - (window - 1), F.lit(0)))
    following = [lambda i, k=k: F.get("_words", i + k) for k in range(1, window)]
    lines = F.filter(F.split("_text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    hashed = words.select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        (F.char_length("_text") - F.col("_spaces")).cast("long").alias("word_chars"),
        occurrences(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        occurrences(F.col("_text"), "[A-Z]").cast("long").alias("n_capitals"),
        lines.alias("_lines"),
        F.transform(starts, lambda word, i: F.xxhash64(word, *(f(i) for f in following))).alias("_windows"),
    )
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = hashed.withColumn("_placed", F.when(repeats, placed))
    same = lambda x, i: (F.get("_placed", i - 1)["h"] == x["h"]) | (F.get("_placed", i + 1)["h"] == x["h"])
    found = F.sort_array(F.transform(F.filter("_placed", lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))
    covered = F.aggregate(
        found,
        F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(window), i - s["last"])).alias("n")),
        lambda s: s["n"],
    )
    return ordered.select(
        *others,
        *[c for c in MEASURES if c in ordered.columns],
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def allowed_losses(n: Column, risk: float, level: Column) -> Column:
    """The most losses among ``n`` that still prove a loss rate under ``risk``; -1 if none does.

    That is the largest k with P(Binomial(n, risk) <= k) <= level, summed up term by term in logs.
    """
    start = F.struct((n * F.log(F.lit(1 - risk))).alias("log"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("k"))

    def step(s: Column, i: Column) -> Column:
        total = s["sum"] + F.exp(s["log"])
        ahead = s["log"] + F.log((n - i) / (i + 1)) + F.log(F.lit(risk / (1 - risk)))
        return F.struct(F.coalesce(ahead, F.lit(float("-inf"))).alias("log"), total.alias("sum"), F.when(total <= level, i).otherwise(s["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * risk)), start, step, lambda s: s["k"])


def certified_cutoffs(labelled: DataFrame, stratum: str, risk: float = 0.05, error: float = 0.1) -> DataFrame:
    """One row per stratum and certified rule: ``stratum, rule, cutoff``.

    ``labelled`` holds the measures and ``good`` (boolean). A document breaks a rule if its measure is over the cutoff.
    """
    steps = F.map_from_arrays(F.array(*map(F.lit, RULES)), F.array(*(F.least(F.lit(TOP), F.floor(F.coalesce(f(), F.lit(0)))).cast("int") for f in RULES.values())))
    counts = labelled.select(stratum, "good", F.explode(steps).alias("rule", "step")).groupBy(stratum, "rule", "step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    whole = Window.partitionBy(stratum, "rule")
    beyond = whole.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    tested = counts.select(
        stratum,
        "rule",
        "step",
        *(F.coalesce(F.sum(c).over(beyond), F.lit(0)).alias(f"{c}_lost") for c in ("good", "bad")),
        *(F.sum(c).over(whole).alias(f"n_{c}") for c in ("good", "bad")),
    )
    sizes = tested.groupBy(stratum, "rule").agg(F.max("n_good").alias("n"))
    level = F.lit(error) / F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    limits = sizes.select(stratum, "rule", level.alias("level"), "n").select(F.col(stratum).alias("_s"), F.col("rule").alias("_r"), allowed_losses(F.col("n"), risk / len(RULES), F.col("level")).alias("limit"))
    certified = tested.join(limits, (F.col(stratum) == F.col("_s")) & (F.col("rule") == F.col("_r"))).where(F.col("good_lost") <= F.col("limit"))
    gain = F.col("bad_lost") / F.greatest("n_bad", F.lit(1)) - F.col("good_lost") / F.greatest("n_good", F.lit(1))
    return certified.groupBy(stratum, "rule").agg(F.max_by("step", F.struct(gain, F.col("step"))).alias("cutoff"))


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", min_words: int = 50, max_repeat_percent: int = 50, risk: float = 0.05, error: float = 0.1
) -> DataFrame:
    """Per row of ``docs``: id, measures, ``base_failed``, ``broken_rules`` and ``kept``.

    ``labels`` has the id and ``quality`` (1 good, 0 bad, null unlabelled). ``base_failed`` marks texts
    of under ``min_words`` words or with more than ``max_repeat_percent`` of them repeated; null and
    empty texts are among them. Documents without a language form a stratum of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = text_measures(docs.select(F.col(id_col).alias("id"), F.coalesce(stratum_col, F.lit("")).alias("stratum"), F.col(text_col).alias("text"))).checkpoint()
    good = labels.where("quality is not null").groupBy(F.col(id_col).alias("id")).agg((F.max("quality") == 1).alias("good"))
    cutoffs = certified_cutoffs(measured.join(good, "id"), "stratum", risk, error)
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")).checkpoint()
    judged = measured.join(bounded_broadcast(by_stratum), "stratum", "left")
    broken = F.array_compact(F.array(*(F.when(F.least(F.lit(TOP), F.floor(f())) > F.try_element_at("cutoffs", F.lit(rule)), F.lit(rule)) for rule, f in RULES.items())))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = judged.select(F.col("id").alias(id_col), *MEASURES, failed.alias("base_failed"), broken.alias("broken_rules"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its measures and whether the fixed and the certified rules keep it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    judged = judge_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")
