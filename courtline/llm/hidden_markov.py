"""Hidden Markov language model over words, trained by Baum-Welch on Spark.

The most frequent words are symbols of their own; every other word belongs to
a class given by its last two bytes, and its probability inside the class
follows its corpus count. States, transitions and the states' symbol
probabilities are learned: each round, tasks run forward-backward over their
documents and emit expected counts, Spark sums them, and the next model is
estimated from the sums. The model has a fixed size; the word counts, which
grow with the corpus, stay in a distributed table.

A text's probability is exact: the scaled forward recursion runs over all its
words and the end token, and each class word adds its share of the class.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import hashed_words, scratch_table
from courtline.session import ship_code

STATES = 8
OWN_SYMBOLS = 4096
CLASSES = 1024
SYMBOLS = OWN_SYMBOLS + CLASSES + 1  # the last one ends a text
# Counts of this many most frequent words at most are sent to every task; rarer ones are joined.
SENT_WORDS = 1 << 17
# Each round learns from its own share of the texts, so that one pass covers all of them.
ROUNDS = 8
SEGMENT = 128
ADDED = 0.1


class Vocabulary(NamedTuple):
    words: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray
    symbols: np.ndarray  # -1 for words that go by their class
    class_log: np.ndarray  # log10 of each class's total weight


class Chain(NamedTuple):
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # symbols x states


def _count(batches):
    for batch in batches:
        for _, words, _, stems in hashed_words(batch["text"], (-2,)):
            word, at, n = np.unique(words, return_index=True, return_counts=True)
            kind = (stems[at, 0] % np.uint64(CLASSES)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array(kind), pa.array(n.astype(np.int64))], names=["word", "kind", "n"]
            )


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, kind, n): how often each word occurs in ``texts`` (text), and its class."""
    return (
        texts.select("text").mapInArrow(_count, "word long, kind int, n long")
        .groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n"))
    )


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The frequent words of ``counts`` and the weight of every class. Of fixed size."""
    frequent = counts.orderBy(F.desc("n"), "word").limit(SENT_WORDS).toPandas()
    words, n = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    kind = frequent["kind"].to_numpy(np.int64)
    # An unknown word of a class weighs ADDED, like everywhere else.
    weight = np.full(CLASSES, ADDED)
    for row in counts.groupBy("kind").agg(F.sum(F.col("n") + ADDED).alias("weight")).collect():
        weight[row["kind"]] += row["weight"]
    own = slice(0, OWN_SYMBOLS)
    weight = np.maximum(weight - np.bincount(kind[own], n[own] + ADDED, CLASSES), ADDED)
    symbols = np.full(len(words), -1)
    symbols[own] = np.arange(len(words[own]))
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], symbols[order], np.log10(weight))


CODED = "text_id long, doc_id long, training boolean, symbols binary, n_tokens long, n_known long, own_log double, class_log double, weight_log double, rare array<long>"


def _coded(shared):
    """Texts as symbol sequences, with what is known about their words' counts here."""

    def run(batches):
        v = shared.value
        log_count = np.log10(v.counts + ADDED)
        for batch in batches:
            rows = []
            for first, words, bounds, stems in hashed_words(batch["text"], (-2,)):
                kind = (stems[:, 0] % np.uint64(CLASSES)).astype(np.int64)
                at = np.minimum(np.searchsorted(v.words, words), max(0, len(v.words) - 1))
                sent = v.words[at] == words if len(v.words) else np.zeros(len(words), bool)
                own = np.zeros(len(words), bool)
                symbol, log_n = OWN_SYMBOLS + kind, np.zeros(len(words))
                if len(v.words):
                    own = sent & (v.symbols[at] >= 0)
                    symbol = np.where(own, v.symbols[at], symbol)
                    log_n = np.where(sent, log_count[at], 0.0)
                sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (
                    log_n * own, log_n * ~own, np.where(own, 0.0, v.class_log[kind]), sent)]
                symbol = symbol.astype("<i2")
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    own_log, class_log, weight_log, known = (s[b] - s[a] for s in sums)
                    text = np.append(symbol[a:b], np.int16(SYMBOLS - 1)).tobytes()
                    rare = words[a:b][~sent[a:b]].view(np.int64)
                    rows.append((text, int(b - a) + 1, int(known) + 1, own_log, class_log, weight_log, rare))
            types = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)]
            names = [part.split()[0] for part in CODED.split(", ")]
            yield pa.RecordBatch.from_arrays([batch["text_id"], batch["doc_id"], batch["training"], *columns], names=names)

    return run


def _expected_counts(shared):
    """Expected starts, steps and symbols of the hidden states over all texts of a task."""

    def run(batches):
        chain = shared.value
        starts, steps = np.zeros(STATES), np.zeros((STATES, STATES))
        symbols = np.zeros((SYMBOLS, STATES))
        for batch in batches:
            texts = [np.frombuffer(s.as_buffer(), "<i2") for s in batch["symbols"]]
            parts = [t[i : i + SEGMENT] for t in texts for i in range(0, len(t), SEGMENT)]
            parts.sort(key=len, reverse=True)
            for first in range(0, len(parts), 4096):
                _add_expected(chain, parts[first : first + 4096], starts, steps, symbols)
        values = np.concatenate([starts, steps.ravel(), symbols.ravel()])
        at = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(values[at])], names=["at", "value"])

    return run


def _add_expected(chain: Chain, parts, starts, steps, symbols) -> None:
    """Scaled forward-backward over segments, longest first, all at once."""
    lengths = np.array([len(p) for p in parts])
    length = int(lengths[0])
    active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(length + 1)]  # longer than t
    padded = np.zeros((len(parts), length), np.int64)
    for row, p in zip(padded, parts):
        row[: len(p)] = p
    emit = chain.emit[padded]
    forward = np.empty_like(emit)
    scale = np.ones((len(parts), length))
    state = np.broadcast_to(chain.start, (len(parts), STATES))
    for t in range(length):
        n = active[t]
        state = (state[:n] @ chain.step if t else state[:n]) * emit[:n, t]
        scale[:n, t] = state.sum(axis=1)
        state = state / scale[:n, t, None]
        forward[:n, t] = state
    backward = np.ones((len(parts), STATES))
    for t in range(length - 1, -1, -1):
        n = active[t]
        share = forward[:n, t] * backward[:n]
        np.add.at(symbols, padded[:n, t], share)
        if t:
            ahead = emit[:n, t] * backward[:n] / scale[:n, t, None]
            steps += chain.step * (forward[:n, t - 1].T @ ahead)
            backward[:n] = ahead @ chain.step.T
        else:
            starts += share.sum(axis=0)


def _estimated(counts: np.ndarray, prior: np.ndarray) -> Chain:
    start = counts[:STATES] + 1
    step = counts[STATES : STATES + STATES**2].reshape(STATES, STATES) + 0.1
    # Each state's symbols lean on the corpus as a whole, so none is impossible.
    emit = counts[STATES + STATES**2 :].reshape(SYMBOLS, STATES) + 100 * prior[:, None]
    return Chain(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def train(coded: DataFrame, vocabulary_: Vocabulary, texts: int, seed: int = 7) -> Chain:
    """Baum-Welch over ``coded`` texts: one round per share, sums of earlier rounds fading by half."""
    prior = np.zeros(SYMBOLS)
    own = vocabulary_.symbols >= 0
    prior[vocabulary_.symbols[own]] = vocabulary_.counts[own] + ADDED
    prior[OWN_SYMBOLS:-1] = 10**vocabulary_.class_log
    prior[-1] = texts + ADDED
    prior /= prior.sum()
    random = np.random.default_rng(seed)
    emit = prior[:, None] * np.exp(random.normal(size=(SYMBOLS, STATES)))
    chain = Chain(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.05 / (STATES - 1)), emit / emit.sum(axis=0))
    np.fill_diagonal(chain.step, 0.95)
    total = np.zeros(STATES + STATES**2 + SYMBOLS * STATES)
    context = coded.sparkSession.sparkContext
    for share in range(ROUNDS):
        part = coded.where(F.pmod(F.xxhash64("text_id"), F.lit(ROUNDS)) == share).select("symbols")
        sums = part.mapInArrow(_expected_counts(context.broadcast(chain)), "at long, value double")
        sums = sums.groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        total /= 2
        total[sums["at"].to_numpy(np.int64)] += sums["value"].to_numpy(float)
        chain = _estimated(total, prior)
    return chain


def _likelihood(shared):
    """log10 probability of whole symbol sequences by the scaled forward recursion."""

    def run(batches):
        chain = shared.value
        for batch in batches:
            texts = [np.frombuffer(s.as_buffer(), "<i2") for s in batch["symbols"]]
            lengths = np.array([len(t) for t in texts], np.int64)
            order = np.argsort(-lengths, kind="stable")
            flat = np.concatenate([texts[i] for i in order]) if texts else np.zeros(0, "<i2")
            lengths = lengths[order]
            first = np.cumsum(lengths) - lengths
            total = np.zeros(len(texts))
            state = np.broadcast_to(chain.start, (len(texts), STATES))
            for t in range(int(lengths.max(initial=0))):
                n = int(np.searchsorted(-lengths, -t, "left"))
                state = (state[:n] @ chain.step if t else state[:n]) * chain.emit[flat[first[:n] + t]]
                scale = state.sum(axis=1)
                total[:n] += np.log10(scale)
                state /= scale[:, None]
            out = np.zeros(len(texts))
            out[order] = total
            yield pa.RecordBatch.from_arrays([batch["text_id"], pa.array(out)], names=["text_id", "chain_log"])

    return run


def scores(documents: DataFrame, training: str) -> DataFrame:
    """Model and baseline log10 probabilities of every row of ``documents`` (doc_id, text).

    ``training`` is a condition on the row that picks the texts to learn from.
    The baseline gives each word its count plus 0.1. NULL and empty texts are
    the end token alone. Works, with a flat model, if there is nothing to learn from.
    """
    ship_code(documents.sparkSession)
    context = documents.sparkSession.sparkContext
    documents = documents.select("doc_id", "text", F.coalesce(F.expr(training), F.lit(False)).alias("training"))
    counts = scratch_table(word_counts(documents.where("training")), "word-counts")
    words, occurrences = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = documents.where("training").count()
    all_tokens, distinct = occurrences + ends, words + (ends > 0)
    v = vocabulary(counts)

    # Writing the ids with the coded texts fixes them.
    texts = documents.withColumn("text_id", F.monotonically_increasing_id())
    columns = texts.select("text_id", "doc_id", "training", "text")
    coded = scratch_table(columns.mapInArrow(_coded(context.broadcast(v)), CODED), "coded-texts")
    chain = context.broadcast(train(coded.where("training"), v, ends))

    rare = (
        coded.select("text_id", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("text_id")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_log"), F.count("n").alias("rare_known"))
    )
    likelihood = coded.select("text_id", "symbols").mapInArrow(_likelihood(chain), "text_id long, chain_log double")
    end_log = float(np.log10(ends + ADDED))
    all_log = float(np.log10(all_tokens + ADDED * (distinct + 1)))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return (
        coded.drop("symbols", "rare")
        .join(likelihood, "text_id")
        .join(rare, "text_id", "left")
        .select(
            "doc_id",
            (~F.col("training")).alias("held_out"),
            "n_tokens",
            (F.col("n_known") - int(ends == 0) + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(all_tokens).cast("long").alias("train_tokens"),
            (F.col("own_log") + F.col("class_log") + rare_log + end_log - F.col("n_tokens") * all_log).alias("base_score"),
            (F.col("chain_log") + F.col("class_log") + rare_log - F.col("weight_log")).alias("score"),
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from nine tenths of them (by checksum of the id)."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scores(documents, "crc32(cast(doc_id as string)) % 10 != 0").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    )
