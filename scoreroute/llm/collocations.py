"""Mine collocations: phrases whose words stand together far more often than their parts would by chance.

Counting every phrase of a corpus would shuffle several times its size, so frequent phrases are found first:

1. Words are counted. Phrases that hold a rare word are rare themselves and never leave their task.
2. The other phrases go, as hashes, to hash partitions. Each partition keeps a Misra-Gries summary: it merges what arrives
   and, when it holds more counters than its capacity, takes the same amount off all of them. The capacity exceeds the partition's
   mass divided by the frequency threshold, so that no frequent phrase can lose all of its count. Longer phrases follow
   after pairs, and only where all their pairs survived.
3. A second pass counts the surviving phrases exactly, as text. A false survivor only costs work.

What survives is sent to the tasks as a bit table of fixed size, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreroute.llm.bit_table import bit_table, is_set
from scoreroute.llm.texts import LOWER, mix, prefix_hash, runs, signed, slices, span_hash, text_buffer
from scoreroute.operators.joins import bounded_broadcast
from scoreroute.storage import ensure_checkpoint_dir

#: Bytes that end a piece of text; phrases do not cross them. Words end there and at spaces and tabs.
STOP = np.zeros(256, bool)
STOP[[*b".,;:!?\n\v\f\r"]] = True
WORD = ~STOP
WORD[[*b" \t"]] = False

#: Phrases a task gathers before it merges repeats, and the most that one summary should take in.
BUFFER, PARTITION_MASS = 1 << 21, 1 << 27
#: Summaries get the upper 40 bits of a hash; phrases that share them are counted together and told apart in the second pass.
SENT = ~np.uint64((1 << 24) - 1)


class Words:
    """The words of some consecutive texts; a phrase is named by its first word's number and its length."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, langs: np.ndarray):
        self.text = LOWER[data]
        self.start, self.end = runs(WORD[self.text], bounds)
        doc = np.searchsorted(bounds, self.start, "right") - 1
        self.doc, self.lang = doc, langs[doc]
        self.piece = np.cumsum(STOP[self.text])[self.start] + doc if len(doc) else doc
        self.prefix = prefix_hash(span_hash(prefix_hash(self.text), self.start, self.end))

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all phrases of ``length`` words. Equal phrases of different languages differ."""
        first = np.arange(max(0, len(self.start) - length + 1))
        first = first[self.piece[first] == self.piece[first + length - 1]]
        return first, mix(span_hash(self.prefix, first, first + length) ^ self.lang[first])

    def spelled(self, first: int, length: int) -> bytes:
        return b" ".join(self.text[self.start[i] : self.end[i]].tobytes() for i in range(first, first + length))


def words_of(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, Words]]:
    """The languages and words of ``lang, text`` rows, in slices of bounded size."""
    for a, b, data, bounds in slices(batch.column("text")):
        names = batch.column("lang").slice(a, b - a)
        letters, cuts = text_buffer(names)
        yield names, Words(data, bounds, span_hash(prefix_hash(letters[: cuts[-1]]), cuts[:-1], cuts[1:]))


def word_hashes_of(words: DataFrame) -> DataFrame:
    """``hash`` of each word in ``lang, text``, as in :meth:`Words.phrases`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in words_of(batch):
                yield pa.RecordBatch.from_arrays([signed(found.phrases(1)[1])], ["hash"])

    return words.mapInArrow(run, "hash long")


def count_phrases(docs: DataFrame, lengths: range, table: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, a``: exact counts of all phrases of these lengths or, with a table, of those set in it."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, words in words_of(batch):
                for length in lengths:
                    first, hashes = words.phrases(length)
                    if shared.value is not None:
                        known = is_set(shared.value, hashes)
                        first, hashes = first[known], hashes[known]
                    _, at, n = np.unique(hashes, return_index=True, return_counts=True)
                    first = first[at]
                    texts = pa.array([words.spelled(i, length) for i in first.tolist()], pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(words.doc[first])), texts, pa.array(n)], ["lang", "phrase", "n"])

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))


def summary(capacity: int, min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Misra-Gries over one partition's ``hash, n``: every hash whose sum of ``n`` can reach ``min_count``.

    Taking ``cut`` off more than ``capacity`` counters uses up as many times ``cut`` of the mass, so all cuts together stay
    below mass / capacity. Should they still come to reach ``min_count``, the summary grows instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, lost = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        waiting, size = [], 0

        def merged() -> tuple[np.ndarray, np.ndarray, int]:
            keys = np.concatenate([hashes, *(b.column(0).to_numpy() for b in waiting)])
            order = np.argsort(keys, kind="stable")
            keys, sums = keys[order], np.concatenate([counts, *(b.column(1).to_numpy() for b in waiting)])[order]
            new = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
            keys, sums = keys[new], np.add.reduceat(sums, new) if len(new) else sums
            if len(keys) > capacity:
                cut = int(np.partition(sums, -capacity - 1)[-capacity - 1])
                if lost + cut < min_count:
                    return keys[sums > cut], sums[sums > cut] - cut, lost + cut
            return keys, sums, lost

        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size > max(capacity, len(hashes)):
                hashes, counts, lost = merged()
                waiting, size = [], 0
        hashes, counts, lost = merged()
        yield pa.RecordBatch.from_arrays([pa.array(hashes[counts + lost >= min_count])], ["hash"])

    return run


def frequent_phrases(docs: DataFrame, lengths: range, part: int, table: np.ndarray, min_count: int, n_words: int) -> DataFrame:
    """Hashes of all phrases that can occur ``min_count`` times, for phrases whose parts of ``part`` words are all in ``table``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def merge(found: list[np.ndarray]) -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate(found) & SENT, return_counts=True)
        return pa.RecordBatch.from_arrays([signed(hashes), pa.array(n)], ["hash", "n"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for _, words in words_of(batch):
                first, hashes = words.phrases(part)
                known = np.zeros(len(words.start) + 1, np.int64)
                known[first + 1] = is_set(shared.value, hashes)
                known = np.cumsum(known)
                for length in lengths:
                    first, hashes = words.phrases(length)
                    parts = length - part + 1
                    found.append(hashes[known[first + parts] - known[first] == parts])
                    size += len(found[-1])
                if size > BUFFER:
                    yield merge(found)
                    found, size = [], 0
        if found:
            yield merge(found)

    mass = n_words * len(lengths)
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-mass // PARTITION_MASS))
    capacity = 2 * mass // (partitions * min_count) + 1024
    return docs.mapInArrow(gather, "hash long, n long").repartition(partitions, "hash").mapInArrow(summary(capacity, min_count), "hash long")


def joined(words: str, start: str, length: str):
    return F.expr(f"array_join(slice({words}, {start}, {length}), ' ')")


def mine_collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, absorbed_at: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of 2 to ``longest`` words.

    A phrase occurs ``a`` times, ``min_count`` at least, and its language has ``n`` words. Of all cuts in two parts with
    ``l`` and ``r`` occurrences, the one with the lowest score ``floor(1000 * a * n / (l * r))`` counts. A phrase inside a longer one that
    occurs at least ``absorbed_at`` percent as often is left out. A-Z match a-z. Null or empty texts have no phrases, a null language is
    ``und``, and repeated rows count each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = count_phrases(texts, range(1, 2)).checkpoint()
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n")).checkpoint()
    common = words.where(F.col("a") >= min_count)
    n_words = sizes.agg(F.sum("n")).first()[0] or 0

    known = bit_table(word_hashes_of(common.select("lang", F.col("phrase").alias("text"))))
    table = bit_table(frequent_phrases(texts, range(2, 3), 1, known, min_count, n_words))
    if longest > 2:
        table |= bit_table(frequent_phrases(texts, range(3, longest + 1), 2, table, min_count, n_words))
    found = count_phrases(texts, range(2, longest + 1), table).where(F.col("a") >= min_count).select("lang", "phrase", "a").checkpoint()

    split = found.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    counts = found.unionByName(common.select("lang", "phrase", "a"))
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined("words", "1", "k").alias("left"), joined("words", "k + 1", "size - k").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    exact = "(1000 * cast(a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    lowest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r", "n")).alias("cut")
    scored = cuts.join(bounded_broadcast(sizes), "lang").groupBy("lang", "phrase", "a").agg(lowest)

    inner = split.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.expr("sequence(1, size - length + 1)"))).select("lang", joined("words", "start", "length").alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    whole = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < absorbed_at * F.col("a"), F.lit(True)))

    # A language may hold most phrases: its best ones are found in shares first.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = whole.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest collocations of two to five words."""
    return mine_collocations(spark.read.parquet(f"{tables_dir}/documents.parquet").select("text", "lang"))
