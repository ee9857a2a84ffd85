"""Score texts with a log-bilinear language model trained on the corpus itself.

Every word that stands in the training texts ``MIN_COUNT`` times or more has a class. The ``FREQUENT`` most frequent words are classes of
their own; the others share ``SHARED`` classes by the words that they follow. All rarer words form one more class. So the
vocabulary grows with the corpus, while the tables sent to tasks keep their size.

For each of the last ``REACH`` words, classes get vectors: the score of a class after a context class is the product of their vectors plus
a bias. Training contrasts observed pairs with noise drawn from the class frequencies (noise-contrastive estimation), so no step needs a normalising sum.
One batched matrix product over all contexts then gives normalised probabilities. They are mixed with the plain class frequencies, in
shares that suit a part of the training texts left out of the pairs, and a word has its share of its class by its own count.

Counts and classes of words stay sharded: each chunk of documents asks for its distinct words once and keeps its texts as class numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.llm.bit_table import bit_table, is_set
from scoreroute.llm.texts import CHUNK, SLICE_BYTES, in_chunks, signed, slices, word_hashes
from scoreroute.storage import ensure_checkpoint_dir, free_shuffles

FREQUENT, SHARED, MIN_COUNT = 510, 64, 10
RARE = FREQUENT + SHARED
CLASSES = BEGIN = RARE + 1
WIDTH, STEPS, BATCH, NOISE = 24, 1500, 4096, 8
#: Words looked back, and the least share of a mixture's parts.
REACH, GRAIN = 3, 10
#: Numbers that describe a word's company, their precision, and the words that the shared classes are fitted on.
TRAITS, PRECISION, FITTED_WORDS = 8, 1000, 20_000
END = np.uint64(0x656E64)


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end symbol after each text, and each text's bounds in them."""
    hashes, at = word_hashes(data, bounds)
    return np.insert(hashes, at[1:], END), at + np.arange(len(at))


def batch_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [tokens(data, bounds) for _, _, data, bounds in slices(column)]
    sizes = np.concatenate([[0], *(np.diff(at) for _, at in parts)])
    return np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in parts)]), np.cumsum(sizes).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, total`` over the column ``text``; words are hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = np.unique(batch_tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([signed(word), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("total"))


def word_classes(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """A word's place in the sorted vocabulary, or the vocabulary's length for any other word."""
    place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[place] == words, place, len(vocabulary)) if len(vocabulary) else np.zeros(len(words), np.int64)


def contexts(classes: np.ndarray, at: np.ndarray, rare: int) -> np.ndarray:
    """For each token, the class of the last vocabulary word before it in its text, or ``rare`` at the beginning."""
    place = np.arange(1, len(classes) + 1)
    last = np.maximum.accumulate(np.where(classes < rare, place, 0))
    last = np.concatenate([[0], last[:-1]])
    begin = np.repeat(at[:-1], np.diff(at))
    return np.where(last > begin, classes[last - 1], rare)


def pair_counts(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each class follows each context, over the column ``text``."""
    size = len(vocabulary) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for _, _, data, bounds in slices(batch.column("text")):
                words, at = tokens(data, bounds)
                classes = word_classes(words, vocabulary)
                total += np.bincount(contexts(classes, at, size - 1) * size + classes, minlength=size * size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["pair", "n"])

    found = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size)
    out[found["pair"].to_numpy(np.int64)] = found["n"]
    return out.reshape(size, size)


def context_traits(counts: np.ndarray) -> np.ndarray:
    """Whole numbers that tell contexts apart by what follows them: the main directions of their scaled pair counts."""
    before, after = counts.sum(axis=1) + 1, counts.sum(axis=0) + 1
    u, weight, _ = np.linalg.svd(counts / np.sqrt(np.outer(before, after)))
    traits = np.zeros((len(counts), TRAITS))
    found = (u * weight)[:, 1 : TRAITS + 1] * np.sqrt(before.sum() / before)[:, None]
    traits[:, : found.shape[1]] = np.clip(found, -10, 10)
    return np.rint(traits * PRECISION).astype(np.int64)


def word_traits(texts: DataFrame, vocabulary: np.ndarray, traits: np.ndarray, wanted: DataFrame) -> DataFrame:
    """``word, total, t0, t1, ...``: the count of each ``wanted`` word, and of a few others, and the summed traits of its contexts."""
    names = [f"t{i}" for i in range(TRAITS)]
    table = texts.sparkSession.sparkContext.broadcast(bit_table(wanted.select(F.col("word").alias("hash"))))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, at = batch_tokens(batch.column("text"))
            context = contexts(word_classes(words, vocabulary), at, len(vocabulary))
            asked = is_set(table.value, words)
            words, context = words[asked], context[asked]
            word, place, n = np.unique(words, return_inverse=True, return_counts=True)
            sums = [np.bincount(place, traits[context, i], len(word)).astype(np.int64) for i in range(TRAITS)]
            yield pa.RecordBatch.from_arrays([signed(word), pa.array(n), *map(pa.array, sums)], ["word", "n", *names])

    found = texts.mapInArrow(gather, f"word long, n long, {', '.join(f'{t} long' for t in names)}")
    return found.groupBy("word").agg(F.sum("n").alias("total"), *[F.sum(t).alias(t) for t in names])


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def centres_of(points: np.ndarray, seed: int = 1) -> np.ndarray:
    """At most ``SHARED`` centres of the points."""
    centres = np.random.default_rng(seed).permutation(points)[:SHARED]
    for _ in range(10):
        own = nearest(points, centres)
        size = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, points[:, i], len(centres)) for i in range(points.shape[1])], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def classed_words(training: DataFrame) -> DataFrame:
    """``word, total, class`` for every word of the column ``text``, checkpointed.

    The centres of the shared classes are fitted on the ``FITTED_WORDS`` most frequent words; every word is then assigned.
    Rare words, most of all words, share one class whatever their company, so no traits are gathered for them.
    """
    counts = word_counts(training).checkpoint()
    top = [r.word for r in counts.orderBy(F.desc("total"), "word").limit(FREQUENT).collect()]
    vocabulary = np.sort(np.array(top, np.int64).view(np.uint64))
    frequent = F.col("total") >= MIN_COUNT
    known = word_traits(training, vocabulary, context_traits(pair_counts(training, vocabulary)), counts.where(frequent)).where(frequent).checkpoint()
    company = [(F.col(f"t{i}") / F.col("total")).alias(f"t{i}") for i in range(TRAITS)]
    sample = known.orderBy(F.desc("total"), "word").limit(FITTED_WORDS).select(*company).toPandas()
    centres = centres_of(sample.to_numpy(float)) if len(sample) else np.zeros((1, TRAITS))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, total, *sums = (c.to_numpy() for c in batch.columns)
            own = word_classes(word.view(np.uint64), vocabulary)
            shared = np.where(total >= MIN_COUNT, FREQUENT + nearest(np.stack(sums, axis=1) / total[:, None], centres), RARE)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.where(own < len(vocabulary), own, shared).astype(np.int16))], ["word", "total", "class"])

    rare = counts.where(~frequent).select("word", "total", *[F.lit(0).cast("long").alias(f"t{i}") for i in range(TRAITS)])
    return known.unionByName(rare).mapInArrow(assign, "word long, total long, class short").checkpoint()


def class_sizes(words: DataFrame) -> np.ndarray:
    """What a word's count is divided by to give its share of its class; a rare word's count is raised by one, so that unknown words have a share too."""
    sizes = np.ones(CLASSES)
    for r in words.groupBy("class").agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("n")).collect():
        sizes[r["class"]] = r.total + (r.n + 1 if r["class"] == RARE else 0)
    return sizes


def trained(counts: np.ndarray, seed: int = 1) -> np.ndarray:
    """Probabilities of each class (column) after each context (row), learned from pair counts by contrast with noise."""
    rng, (rows, size) = np.random.default_rng(seed), counts.shape
    frequency = counts.sum(axis=0) + 0.5
    noise = frequency / frequency.sum()
    context, word, bias = rng.normal(0, 0.1, (rows, WIDTH)), rng.normal(0, 0.1, (size, WIDTH)), np.log(noise)
    parameters = [context, word, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    observed, drawn = np.cumsum(counts.ravel()), np.cumsum(noise)
    for step in range(1, STEPS + 1 if observed[-1] else 1):
        pair = np.minimum(np.searchsorted(observed, rng.random(BATCH) * observed[-1], "right"), rows * size - 1)
        u = pair // size
        w = np.minimum(np.searchsorted(drawn, rng.random((BATCH, NOISE + 1)) * drawn[-1]), size - 1)
        w[:, 0] = pair % size
        energy = np.einsum("bd,bkd->bk", context[u], word[w]) + bias[w] - np.log(NOISE * noise[w])
        error = -1 / (1 + np.exp(-np.clip(energy, -30, 30)))
        error[:, 0] += 1
        each = np.bincount((u[:, None] * size + w).ravel(), error.ravel() / BATCH, rows * size).reshape(rows, size)
        for p, (m, v), g in zip(parameters, moments, (each @ word, each.T @ context, each.sum(axis=0))):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p += 0.03 * (1 - step / STEPS) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    scores = context @ word.T + bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def coded_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row + 1, classes, bounds)`` over slices of a column ``classes`` of two-byte numbers."""
    column = batch.column("classes").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        part = np.frombuffer(column.buffers()[2], np.uint8)[bounds[row] : bounds[end]].copy().view(np.int16)
        yield row, end, part.astype(np.int64), (bounds[row : end + 1] - bounds[row]) // 2
        row = end


def earlier(classes: np.ndarray, at: np.ndarray, back: int) -> np.ndarray:
    """For each token, the class ``back`` tokens before it, or ``BEGIN`` before its text."""
    place = np.arange(len(classes)) - back
    return np.where(place >= np.repeat(at[:-1], np.diff(at)), classes[np.maximum(place, 0)], BEGIN)


def class_pairs(coded: DataFrame) -> np.ndarray:
    """How often each class stands 1, 2, ... ``REACH`` tokens after each context."""
    shape = (REACH, CLASSES + 1, CLASSES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for _, _, classes, at in coded_texts(batch):
                for back in range(REACH):
                    pair = earlier(classes, at, back + 1) * CLASSES + classes
                    total[back] += np.bincount(pair, minlength=shape[1] * CLASSES).reshape(shape[1:])
        total = total.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["pair", "n"])

    found = coded.select("classes").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(shape)
    out.ravel()[found["pair"].to_numpy(np.int64)] = found["n"]
    return out


def parts_of(tables: np.ndarray, frequency: np.ndarray, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each token's class probability by its frequency and by each of the words before it, one column each."""
    return np.stack([frequency[classes], *(table[earlier(classes, at, i + 1), classes] for i, table in enumerate(tables))], axis=1)


def best_shares(coded: DataFrame, tables: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The mixture of all parts, in steps of one ``GRAIN``-th, under which the texts are most likely."""
    cuts = np.array(list(combinations(range(1, GRAIN), REACH)))
    shares = np.diff(np.pad(cuts, ((0, 0), (1, 1)), constant_values=((0, 0), (0, GRAIN)))) / GRAIN

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shares))
        for batch in batches:
            for _, _, classes, at in coded_texts(batch):
                parts = parts_of(tables, frequency, classes, at)
                total += [np.log(parts @ mixture).sum() for mixture in shares]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(shares))), pa.array(total)], ["mixture", "likely"])

    found = coded.select("classes").mapInArrow(judge, "mixture long, likely double").groupBy("mixture").agg(F.sum("likely").alias("likely"))
    best = found.orderBy(F.desc("likely"), "mixture").first()
    return shares[best.mixture if best else 0]


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", docs_per_chunk: int = 4096) -> DataFrame:
    """``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model and the counts learn from the rows where ``held_out`` is false or null. ``score`` is the log10-probability
    of the text with its end under the model; ``base_score`` that under add-one word frequencies.
    A null or empty text has one token, its end. Repeated rows are scored alike, and each counts when the model learns.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    words = classed_words(texts.where(~F.col("held_out")).select("text"))
    free_shuffles(docs.sparkSession)
    n, v = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()
    sizes = class_sizes(words)
    chunks = in_chunks(texts, "id", docs_per_chunk)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = batch.column(CHUNK).to_numpy()
            for c in np.unique(chunk):
                part = batch.take(pa.array(np.flatnonzero(chunk == c)))
                words, at = batch_tokens(part.column("text"))
                learned = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), np.diff(at))
                word, place = np.unique(words, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(word), c, np.int32)), signed(word), pa.array(np.bincount(place[learned], minlength=len(word)))], ["chunk", "word", "own"])

    # A rare word whose count a chunk holds in full needs no answer.
    answers = chunks.mapInArrow(ask, "chunk int, word long, own long").join(words, "word")
    answers = answers.where((F.col("total") > F.col("own")) | (F.col("class") < RARE)).select("chunk", "word", "total", "class")

    def encode(asked: pa.Table, answered: pa.Table) -> pa.Table:
        words, at = batch_tokens(asked["text"].combine_chunks())
        held = asked["held_out"].to_numpy()
        word, place = np.unique(words, return_inverse=True)
        count = np.bincount(place[np.repeat(~held, np.diff(at))], minlength=len(word))
        kind = np.full(len(word), RARE, np.int16)
        known = np.searchsorted(word, answered["word"].to_numpy().view(np.uint64))
        count[known], kind[known] = answered["total"].to_numpy(), answered["class"].to_numpy()
        share = np.log10((count + (kind == RARE)) / sizes[kind])
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[at])
        base = total(np.log10(count + 1)[place]) - np.diff(at) * np.log10(n + v + 1)
        rows = {"id": asked["id"], "held_out": pa.array(held), "n_tokens": np.diff(at), "n_known": total((count > 0)[place]), "train_tokens": np.full(len(held), n)}
        codes = kind[place]
        return pa.table(rows | {"base_score": base, "score": total(share[place]), "classes": pa.array([codes[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())})

    schema = f"{texts.select('id').schema.toDDL()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    coded = chunks.groupBy(CHUNK).cogroup(answers.groupBy("chunk")).applyInArrow(encode, f"{schema}, classes binary").checkpoint()

    # One training text in ten decides the shares of the mixture, all others give the pairs.
    learned, chosen = coded.where(~F.col("held_out")), F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    pairs = class_pairs(learned.where(~chosen))
    frequency = (pairs[0].sum(axis=0) + 0.5) / (pairs[0].sum() + 0.5 * CLASSES)
    tables = np.stack([trained(p) for p in pairs])
    shares = best_shares(learned.where(chosen), tables, frequency)
    model = docs.sparkSession.sparkContext.broadcast((tables, frequency, shares))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, frequency, shares = model.value
        for batch in batches:
            scores = batch.column("score").to_numpy().copy()
            for a, b, classes, at in coded_texts(batch):
                likely = np.log10(parts_of(tables, frequency, classes, at) @ shares)
                scores[a:b] += np.diff(np.concatenate([[0], np.cumsum(likely)])[at])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(scores)], batch.schema.names[:-1])

    return coded.mapInArrow(score, schema).withColumnRenamed("id", id_col)


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one in seven, chosen by a checksum of its id, is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
