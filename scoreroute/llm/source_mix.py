"""Mix sources to target weights by drawing fixed-length blocks of words.

Each source's documents form one long stream of words that is cut into blocks of ``block_words``.
The mix is a row of slots, cut into output shards. How many slots of a shard each source gets is a
multinomial draw under the condition that the sources' totals come out at their targets: all
slots of all sources are dealt over the shards by one pseudorandom permutation. A source's own
slots are mapped to its blocks by further permutations, one for each pass over the source, and
slots and blocks are then joined by block number.

The permutations are swap-or-not shuffles, which map any range onto itself without tables, so a
slot knows its shard and its block by arithmetic. All steps are Spark's own operators. No step
gathers a source: running word counts are taken within hashed buckets of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreroute.operators.joins import bounded_broadcast
from scoreroute.storage import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]"
SLOTS_PER_ROW = 8192


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def words_as_written(text: Column) -> Column:
    """The words of a text, each with the white space after it."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))


def permuted(x: Column, n: Column, *seed: Column, rounds: int = 24) -> Column:
    """The place of ``x`` in a pseudorandom permutation of ``0 ... n-1`` that ``seed`` selects."""

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(r, *seed), n) - x, n)
        return F.when(F.xxhash64(F.greatest(x, partner), r, *seed) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), x.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_passes: float = 2) -> DataFrame:
    """``source, source_size`` with ``number, weight, target``: the words that the mix takes from each source.

    Sources in code point order, null last, take the ``weights`` in turn. Together they share
    ``share`` times all words by weight, but none more than ``max_passes`` times its own size; what
    that leaves is shared again among the others. Sorted by size over weight, the sources that
    reach their limit come first, which gives the final level in one pass.
    """
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.select("source", "source_size", number.alias("number")).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    )
    limit = F.col("source_size") * F.lit(float(max_passes))
    by_limit = Window.partitionBy(F.lit(0)).orderBy(limit / F.col("weight"), "number")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    left = F.lit(float(share)) * F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(after)).withColumn("free", F.col("level") * F.col("weight") <= limit)
    level = F.min(F.when(F.col("free"), F.struct(limit / F.col("weight"), F.col("number"), F.col("level")))).over(whole)["level"]
    target = F.when(level.isNull(), limit).otherwise(F.least(limit, level * F.col("weight")))
    return levels.select("source", "source_size", "number", "weight", target.alias("target"))


def slots(sources: DataFrame, block_words: int, blocks_per_shard: int, seed: int) -> DataFrame:
    """``number, block, shard, slot, take``: which words of which block each slot of the mix takes.

    A pass over a source uses each block once, its short last block at the end, so the words taken before
    a slot are known and the last slot stops at the target.
    """
    size, full = F.col("source_size"), F.floor(F.col("source_size") / block_words)
    blocks, want = F.ceil(size / block_words), F.round("target").cast("long")
    count = F.floor(want / size) * blocks + F.ceil((want % size) / block_words)
    counted = sources.where(size > 0).select("number", size, full.alias("full"), blocks.alias("blocks"), want.alias("want"), count.alias("count"))
    order = Window.partitionBy(F.lit(0)).orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    offset = counted.withColumns({"first": F.coalesce(F.sum("count").over(order), F.lit(0)), "all": F.sum("count").over(Window.partitionBy(F.lit(0)))})
    rows = offset.where("count > 0").withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("count") - 1) / SLOTS_PER_ROW))))
    begin = F.col("row") * SLOTS_PER_ROW
    each = rows.repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number", "row").withColumn("k", F.explode(F.sequence(begin, F.least(F.col("count"), begin + SLOTS_PER_ROW) - 1)))
    cut = each.withColumns({"turn": F.floor(F.col("k") / F.col("blocks")), "j": F.col("k") % F.col("blocks")})
    drawn = F.when(F.col("j") == F.col("full"), F.col("j")).otherwise(permuted(F.col("j"), F.col("full"), F.lit(seed), F.col("number"), F.col("turn")))
    place = permuted(F.col("first") + F.col("k"), F.col("all"), F.lit(seed))
    take = F.least(F.lit(block_words), F.col("want") - F.col("turn") * size - F.col("j") * block_words)
    placed = cut.select("number", drawn.alias("block"), place.alias("place"), take.cast("long").alias("take"))
    return placed.select("number", "block", F.floor(F.col("place") / blocks_per_shard).alias("shard"), (F.col("place") % blocks_per_shard).alias("slot"), "take")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_passes: float = 2,
    block_words: int = 256,
    blocks_per_shard: int = 4096,
    seed: int = 17,
    with_text: bool = True,
    docs_per_bucket: int = 50_000,
) -> tuple[DataFrame, DataFrame]:
    """The mix and the documents it draws from.

    The first table has one row for each piece of a document in a slot: ``shard, slot, part,
    source, id, first_word, n_words``, and with ``with_text`` the piece as it stands in its document, up to the next word.
    The second has ``id, source, size, source_size, target`` for every row of ``docs``. Texts that are
    null or hold only white space have no words and are never drawn; documents without a source form a
    source of their own. The draw depends on the documents and ``seed`` alone, so reruns agree.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    key = F.xxhash64("text").alias("version")
    sized = named.select("id", "source", key, F.size(words_of(F.col("text"))).cast("long").alias("size")).checkpoint()
    buckets = max(1, -(-sized.count() // docs_per_bucket))
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    totals = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")).checkpoint()
    sources = source_targets(totals.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, share, max_passes).checkpoint()
    known = bounded_broadcast(sources.withColumnRenamed("source", "_source"))
    listed = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    earlier = lambda w: F.coalesce(w, F.lit(0))
    ahead = totals.withColumn("ahead", earlier(F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))))
    offsets = ahead.join(known, F.col("source").eqNullSafe(F.col("_source"))).select("number", "bucket", "ahead")
    within = Window.partitionBy("number", "bucket").orderBy("id", "version", "size").rowsBetween(Window.unboundedPreceding, -1)
    stream = listed.where("size > 0").withColumn("begin", earlier(F.sum("size").over(within))).join(offsets, ["number", "bucket"]).withColumn("begin", F.col("begin") + F.col("ahead"))
    columns = ["number", "source", "id", "begin", "size"]
    if with_text:
        texts = named.select("id", key, "text").dropDuplicates(["id", "version"])
        stream = stream.join(texts, ["id", "version"])
        columns.append("text")
    numbers = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))

    def piece(block: Column, words: Column) -> Column:
        first = F.greatest(block * block_words - F.col("begin"), F.lit(0))
        n = F.least(F.col("size"), (block + 1) * block_words - F.col("begin")) - first
        text = [F.array_join(F.slice(words, (first + 1).cast("int"), n.cast("int")), "").alias("text")] if with_text else []
        return F.struct(block.alias("block"), first.alias("first_word"), n.alias("n"), *text)

    # Texts move as strings, which take half the room of word arrays; the outer transform splits each text once.
    split = F.array(words_as_written(F.col("text")) if with_text else F.lit(None))
    cut = F.transform(split, lambda words: F.transform(numbers, lambda block: piece(block, words)))[0]
    pieces = stream.select(*columns).select("number", "source", "id", "begin", F.explode(cut).alias("piece")).select("number", "source", "id", "begin", "piece.*")
    offset = F.col("begin") + F.col("first_word") - F.col("block") * block_words
    # The slots grow with the corpus, which Spark can't tell from the few sources they come from: never broadcast them.
    dealt = slots(sources, block_words, blocks_per_shard, seed).hint("merge")
    drawn = pieces.join(dealt, ["number", "block"]).withColumns({"part": offset, "n_words": F.least(F.col("n"), F.col("take") - offset)})
    # Only a source's last slot ends within a piece.
    cut_short = F.array_join(F.slice(words_as_written(F.col("text")), F.lit(1), F.col("n_words").cast("int")), "") if with_text else None
    text = [F.when(F.col("n_words") == F.col("n"), F.col("text")).otherwise(cut_short).alias("text")] if with_text else []
    mix = drawn.where("n_words > 0").select("shard", "slot", "part", "source", F.col("id").alias(id_col), "first_word", "n_words", *text)
    return mix, listed.select(F.col("id").alias(id_col), "source", "size", "source_size", "target")


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    mix, listed = mix_sources(docs, with_text=False)
    taken = mix.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return listed.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
