"""Score texts with a hidden Markov language model that is trained on the corpus.

Latent states, such as the language or register that a text is in, give each
word's class, and the class gives the word.  Classes are hashes of the last
letters of words, so the model's tables have a fixed size however many words
there are; the probability of a word in its class comes from counts of all
words, with one more for each and one unseen word in each class.

Baum-Welch passes go over all training texts.  Each task sums its expected
counts and Spark adds them up by state and class.  The scaled forward recursion
then gives the exact likelihood of a whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.scratch import limit_batches, stored
from regimeflow.llm.words import Words, mix, split_words, text_slices, word_hashes

STATES, CLASSES, PASSES = 6, 4_096, 5
#: The class of the token that ends each text, and its hash.
END, END_HASH = CLASSES, 0
#: Last bytes of a word that make its class.
ENDING = 4
#: Tokens of a text that training takes as one sequence.
STRETCH = 512
#: Bytes of class sequences, two a token, whose forward values training holds at a time.
TRAINING_BYTES = 1 << 18
#: Tokens that each state is taken to have seen, spread as in the corpus.
PRIOR = 100.0
#: A word that is at least one in so many tokens is frequent.  There are no more such words than this, and
#: every task holds their counts; other words are joined with theirs.
FREQUENT = 1 << 22


class Model(NamedTuple):
    """The chances of the first state, of the next one, and of a class in each state (a row for each class)."""

    first: np.ndarray
    next: np.ndarray
    classes: np.ndarray


def word_classes(words: Words) -> np.ndarray:
    """The class of each word."""
    eight = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    length = np.minimum(words.end - words.start, ENDING).astype(np.uint64)
    ending = eight[words.end - length.astype(np.int64)] & ((np.uint64(1) << length * np.uint64(8)) - np.uint64(1))
    return (mix(ending + np.uint64(1)) % np.uint64(CLASSES)).astype(np.uint16)


def _with_ends(words: Words, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of words with one more behind each text, and the index of each text's first, with one more."""
    return np.insert(values, words.first[1:], end), words.first + np.arange(len(words.first))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words = split_words(batch.column("text"))
        found, at, times = np.unique(word_hashes(words), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found.view(np.int64), END_HASH)),
             pa.array(np.append(word_classes(words)[at], END).astype(np.int32)),
             pa.array(np.append(times, len(batch)).astype(np.int64))],
            ["word", "class", "n"],
        )


def _class_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words = split_words(batch.column("text"))
        classes, first = _with_ends(words, word_classes(words), END)
        data = classes.astype("<u2").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([data[2 * i : 2 * j] for i, j in zip(first[:-1], first[1:])])], ["classes"])


def forward(model: Model, classes: np.ndarray, first: np.ndarray, keep: bool = False):
    """The natural log likelihood of each sequence of classes, all sequences stepping at once.

    Sequence i is ``classes[first[i]:first[i + 1]]`` and not empty.  With ``keep``,
    also the scaled forward values and the scales of all tokens.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = first[:-1][order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), "right")
    logs = np.zeros(len(sizes))
    kept = (np.zeros((len(classes), len(model.first))), np.zeros(len(classes))) if keep else None
    state = None
    for t, n in enumerate(running):
        at = begins[:n] + t
        state = (model.first if state is None else state[:n] @ model.next) * model.classes[classes[at]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        logs[:n] += np.log(scale)
        if keep:
            kept[0][at], kept[1][at] = state, scale
    out = np.zeros(len(sizes))
    out[order] = logs
    return (out, *kept, begins, running) if keep else out


def expected_counts(model: Model, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Baum-Welch counts: for each state a row of its uses as first state, before each state, and with each class."""
    _, states, scales, begins, running = forward(model, classes, first, keep=True)
    moves = np.zeros_like(model.next)
    later = None
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = begins[:n] + t
        back = np.ones((n, len(model.first)))
        if later is not None:
            m = len(later)
            moves += states[at[:m]].T @ later
            back[:m] = later @ model.next.T
        later = back * model.classes[classes[at]] / scales[at, None]
        states[at] *= back
    moves *= model.next
    uses = np.stack([np.bincount(classes, s, CLASSES + 1) for s in states.T])
    return np.hstack([states[first[:-1]].sum(axis=0)[:, None], moves, uses])


def train(sequences: DataFrame, frequencies: np.ndarray, passes: int = PASSES, states: int = STATES) -> Model:
    """Fit the model to ``sequences(classes)``, whose classes have the given frequencies."""
    random = np.random.default_rng(7)
    uses = frequencies * np.exp(random.standard_normal((states, CLASSES + 1)))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.05 / states) + 0.95 * np.eye(states),
                  (uses / uses.sum(axis=1, keepdims=True)).T.copy())
    for _ in range(passes):

        def count(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in text_slices(batches, "classes", TRAINING_BYTES):
                data = batch.column("classes").to_pylist()
                classes = np.frombuffer(b"".join(data), "<u2")
                ends = np.cumsum([len(d) // 2 for d in data])
                cuts = [np.arange(a, b, STRETCH) for a, b in zip(np.append(0, ends[:-1]), ends)]
                total = total + expected_counts(model, classes, np.append(np.concatenate(cuts), len(classes)))
            if isinstance(total, np.ndarray):
                state, item = np.nonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(state.astype(np.int32)), pa.array(item.astype(np.int32)), pa.array(total[state, item])],
                    ["state", "item", "n"],
                )

        # One row for each state and class, or each two states, comes back.
        sums = sequences.mapInArrow(count, "state int, item int, n double").groupBy("state", "item").agg(F.sum("n").alias("n"))
        told = sums.toPandas()
        counts = np.zeros((states, 1 + states + CLASSES + 1))
        counts[told["state"], told["item"]] = told["n"]
        start, moves, uses = counts[:, 0] + 1, counts[:, 1 : 1 + states] + 1, counts[:, 1 + states :] + PRIOR * frequencies
        model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True),
                      (uses / uses.sum(axis=1, keepdims=True)).T.copy())
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """The log10 probability of each document under the model and under word frequencies alone.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    The model learns from the rows where ``training`` holds.  Tokens are the
    words of a text, with A-Z lower-cased, and one end.  Returns one row per row
    of ``docs``: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (each token by its count in training plus
    one) and ``score``.  A null text is empty and has its end alone.  With no
    training rows nothing is known and all states and classes are alike.

    Words are told apart by 64-bit hashes.
    """
    limit_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).alias("text")
    learnt = docs.where(training).select(text)
    counts = learnt.mapInArrow(_count_words, "word long, class int, n long")
    counts = stored(counts.groupBy("word", "class").agg(F.sum("n").alias("n")))
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens, words = np.zeros((2, CLASSES + 1))
    tokens[by_class["class"]], words[by_class["class"]] = by_class["n"], by_class["words"]
    sequences = stored(learnt.mapInArrow(_class_sequences, "classes binary"))
    model = train(sequences, (tokens + 1) / (tokens + 1).sum())
    total = int(tokens.sum())
    frequent = counts.where(F.col("n") > total / FREQUENT).where("n > 1").select("word", "n").toPandas().sort_values("word")
    sent = docs.sparkSession.sparkContext.broadcast(
        (tuple(model), np.log10(tokens + words + 1), frequent["word"].to_numpy(), frequent["n"].to_numpy())
    )
    scored = docs.select(F.col("doc_id").cast("long"), text, F.xxhash64(text).alias("text_hash")).mapInArrow(
        lambda batches: _scored(batches, *sent.value),
        "doc_id long, text_hash long, word long, times long, n_tokens long, known long, logs double, model double",
    )
    # A document has one row of its own, with n_tokens, and one for each word that is not frequent.
    seen = F.when(F.col("n_tokens").isNull(), F.col("n"))
    copies = F.count("n_tokens")
    sums = (
        scored.join(counts.select("word", "n"), "word", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            copies.alias("copies"),
            F.max("n_tokens").alias("n_tokens"),
            (F.max("known") + F.coalesce(F.sum(F.when(seen.isNotNull(), F.col("times"))), F.lit(0)) / copies).alias("n_known"),
            (F.max("logs") + F.coalesce(F.sum(F.col("times") * F.log10(seen + 1)), F.lit(0.0)) / copies).alias("logs"),
            F.max("model").alias("model"),
        )
    )
    per_token = float(np.log10(total + words.sum() + 1))
    return sums.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select(
        "doc_id",
        "n_tokens",
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("logs") + F.col("model")).alias("score"),
    )


def _scored(
    batches: Iterator[pa.RecordBatch], tables: tuple, class_logs: np.ndarray, frequent: np.ndarray, times: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """What each document's score takes from the model and the frequent words, and its other words."""
    model, logs = Model(*tables), np.log10(times + 1)
    for batch in text_slices(batches, "text"):
        words = split_words(batch.column("text"))
        n_texts = len(batch)
        classes, first = _with_ends(words, word_classes(words), END)
        hashes, _ = _with_ends(words, word_hashes(words).view(np.int64), END_HASH)
        by_model = forward(model, classes, first) / np.log(10) - np.add.reduceat(class_logs[classes], first[:-1])
        owner = np.repeat(np.arange(n_texts), np.diff(first))
        distinct, code = np.unique(hashes, return_inverse=True)
        place = np.minimum(np.searchsorted(frequent, distinct), max(len(frequent) - 1, 0))
        common = frequent[place] == distinct if len(frequent) else np.zeros(len(distinct), bool)
        worth = np.where(common, logs[place], 0.0) if len(frequent) else np.zeros(len(distinct))
        known, summed = (np.add.reduceat(v[code], first[:-1]) for v in (common.astype(np.int64), worth))
        rare = ~common[code]
        pairs, often = np.unique(owner[rare] * len(distinct) + code[rare], return_counts=True)
        whose, which = np.divmod(pairs, len(distinct))
        doc_id, text_hash = batch.column("doc_id"), batch.column("text_hash")
        names = ["doc_id", "text_hash", "word", "times", "n_tokens", "known", "logs", "model"]
        yield pa.RecordBatch.from_arrays(
            [doc_id, text_hash, text_hash, pa.nulls(n_texts, pa.int64()),
             *(pa.array(v) for v in (np.diff(first), known, summed, by_model))], names
        )
        n = len(pairs)
        yield pa.RecordBatch.from_arrays(
            [doc_id.take(pa.array(whose)), text_hash.take(pa.array(whose)), pa.array(distinct[which]), pa.array(often),
             *(pa.nulls(n, k) for k in (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names
        )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores of the whole ``documents`` table, learnt from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = score_texts(docs, ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scores.columns[1:])
