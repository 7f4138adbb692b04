"""Score texts for toxicity with boosted trees over a few dense features.

The word list comes from the labelled documents: words, and the first letters
of words, that toxic documents use far more often than others.  A text is then
described by how dense such words are, how near to them it speaks to a second
person, and by its capitals, punctuation and disguised words.  Gradient-boosted
trees turn that into a score, and an isotonic fit on labelled documents that
the trees have not seen turns the score into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.scratch import limit_batches, stored
from regimeflow.session import BROADCAST_MAX_ROWS, maybe_broadcast

#: Labelled documents that the trees and the calibration are fitted on, at most; a hash of the id picks them.
FITTED_ROWS = 100_000
#: Terms that a labelled document adds to those tested for the word list, at most about so many.
NEW_TERMS = 100
#: How many times as many toxic documents as others, by their shares, a listed word is in.
LEAST_RATIO = 8.0
#: Letters that a word's beginning has.
STEM = 5
#: Words between a second-person word and a listed one, at most.
REACH = 5

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos ti usted tú".split()
)
#: Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
FEATURES = (
    "listed_rate", "listed_count", "listed_weight", "top_weight", "stem_rate", "stem_weight", "near_second_person",
    "second_person_rate", "capitals", "shouted_words", "punctuation", "exclamations", "disguised_rate", "log_words",
)

_WORD = re.compile(r"[^\W_]+(?:[@$!0-9*][^\W_]+)*")


def _pieces(frames: Iterator[pd.DataFrame], rows: int = 1_000) -> Iterator[pd.DataFrame]:
    """The frames in pieces, so that what is made of them stays small."""
    for frame in frames:
        for i in range(0, len(frame), rows):
            yield frame.iloc[i : i + rows]


def _terms(text: str) -> set[str]:
    """The words of a text, and the beginnings of its longer words, marked by a star."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def toxic_terms(labelled: DataFrame) -> DataFrame:
    """``(term, weight)``: the terms that mark toxic documents, by log ratio of their shares of documents.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1); all its rows are counted.
    A term is listed if chance alone would hardly bring about its count in toxic
    documents for any of the terms tested.  More documents have more terms, so
    they ask for more evidence, and the list needs no fixed size.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _pieces(frames):
            found: dict[str, list[int]] = {}
            for text, toxic in zip(frame["text"], frame["toxic"]):
                for term in _terms(text):
                    found.setdefault(term, [0, 0])[toxic] += 1
            yield pd.DataFrame([(t, *n) for t, n in found.items()], columns=["term", "clean", "toxic"])

    totals = labelled.agg(F.sum("toxic").alias("all_toxic"), F.sum(1 - F.col("toxic")).alias("all_clean"))
    counts = (
        labelled.select("text", "toxic")
        .mapInPandas(count, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("toxic > 0")
    )
    documents = F.col("all_toxic") + F.col("all_clean")
    # The chance of such a count is exp(-evidence) at most (Chernoff's bound).
    among = F.col("toxic") + F.col("clean")
    evidence = F.col("toxic") * F.log(F.col("toxic") / among * documents / F.col("all_toxic")) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / among * documents / F.col("all_clean"))
    ).otherwise(0.0)
    share = (F.col("toxic") + 0.5) / (F.col("all_toxic") + 1) / ((F.col("clean") + 0.5) / (F.col("all_clean") + 1))
    return (
        counts.join(F.broadcast(totals))
        .where(evidence >= F.log(NEW_TERMS * documents))
        .select("term", F.log(share).alias("weight"))
        .where(F.col("weight") >= float(np.log(LEAST_RATIO)))
    )


def text_features(text: str, weights: dict[str, float]) -> tuple[float, ...]:
    """The ``FEATURES`` of a text."""
    words = _WORD.findall(text)
    lower = [w.lower() for w in words]
    n = len(words) or 1
    listed = [(i, weights[w]) for i, w in enumerate(lower) if w in weights]
    stems = [weights[s] for w in lower if len(w) > STEM and (s := w[:STEM] + "*") in weights]
    disguised = [w for w in lower if not w.isalpha() and w.translate(DISGUISES) in weights]
    second = [i for i, w in enumerate(lower) if w in SECOND_PERSON]
    near = 0
    if listed and second:
        at = np.array(second)
        places = np.array([i for i, _ in listed])
        right = np.searchsorted(at, places)
        gap = np.minimum(np.abs(at[np.minimum(right, len(at) - 1)] - places), np.abs(at[np.maximum(right - 1, 0)] - places))
        near = int((gap <= REACH).sum())
    chars = len(text) or 1
    letters = sum(map(len, words)) or 1
    return (
        len(listed) / n, float(len(listed)), sum(w for _, w in listed), max((w for _, w in listed), default=0.0),
        len(stems) / n, sum(stems), near / n, len(second) / n,
        sum(map(str.isupper, text)) / letters, sum(map(str.isupper, words)) / n,
        (chars - letters - sum(map(text.count, " \n\t"))) / chars, text.count("!") / n, len(disguised) / n,
        float(np.log1p(len(words))),
    )


def _own_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``texts`` with the listed terms that each holds, and their weights, by a join."""

    def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _pieces(frames):
            yield frame.assign(term=[list(_terms(t)) for t in frame["text"]]).drop(columns="text").explode("term").dropna()

    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    held = keyed.select("text_key", "text").dropDuplicates(["text_key"]).mapInPandas(spell, "text_key long, term string")
    held = held.join(terms, "term").groupBy("text_key").agg(F.collect_list(F.struct("term", "weight")).alias("held"))
    held = held.select("text_key", F.col("held.term").alias("own_terms"), F.col("held.weight").alias("own_weights"))
    return keyed.join(held, "text_key", "left").drop("text_key")


def score_toxicity(docs: DataFrame, labelled: DataFrame, fitted_rows: int = FITTED_ROWS,
                   most_terms: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The probability that each document is toxic.

    ``docs`` has ``doc_id`` and ``text``; ``labelled`` has these and ``toxic``.
    Other columns are ignored.  Returns one row per row of ``docs``: ``doc_id``,
    ``score`` (0 to 1) and ``predicted`` (1 if the score is 0.5 or more).  A null
    text counts as empty; labelled rows without a label are left out.  Without
    two different labelled rows of each kind, the share of toxic ones is every score.

    The word list counts all labelled rows.  Every task gets it if it has up to
    ``most_terms`` terms; a longer one is joined with the terms of each text, with
    the same result.  Trees and calibration are fitted on about ``fitted_rows`` of
    the labelled rows at most, one in four of each kind for the calibration.
    """
    limit_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).alias("text")
    labelled = labelled.where("toxic in (0, 1)").select("doc_id", text, F.col("toxic").cast("int").alias("toxic"))
    labelled = stored(labelled)
    rows, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    chosen = labelled.withColumn("place", place).where(F.col("place") < 1_000_000 * min(1.0, fitted_rows / max(rows, 1)))
    # The lowest quarter of each kind calibrates, so two different rows are enough for both parts.
    quarter = dict(chosen.groupBy("toxic").agg(F.percentile_approx("place", 0.25)).collect())
    held = F.col("place") <= F.when(F.col("toxic") == 1, F.lit(quarter.get(1))).otherwise(F.lit(quarter.get(0)))
    chosen = stored(chosen.select("text", "toxic", held.alias("held")))
    if chosen.select("toxic", "held").distinct().count() < 4:
        share = float(toxic / rows) if rows else 0.0
        return docs.select("doc_id", F.lit(share).alias("score"), F.lit(int(share >= 0.5)).alias("predicted"))
    terms = stored(toxic_terms(labelled))
    few = terms.limit(most_terms + 1).count() <= most_terms
    sent = docs.sparkSession.sparkContext.broadcast({r.term: r.weight for r in terms.collect()} if few else None)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _pieces(frames):
            if few:
                made = [text_features(t, sent.value) for t in frame["text"]]
            else:
                own = zip(frame["text"], frame.pop("own_terms"), frame.pop("own_weights"))
                made = [text_features(text, {} if held is None else dict(zip(held, weights))) for text, held, weights in own]
            yield pd.concat([frame.drop(columns="text"), pd.DataFrame(made, columns=FEATURES, index=frame.index)], axis=1)

    def described(texts: DataFrame) -> DataFrame:
        kept = [f"{n} {k}" for n, k in texts.dtypes if n != "text"]
        texts = texts if few else _own_terms(texts, terms)
        return texts.mapInPandas(features, ", ".join([*kept, *(f"{n} double" for n in FEATURES)]))

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    known = assembler.transform(stored(described(chosen))).select("features", "toxic", "held")
    trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=20, stepSize=0.2, seed=7).fit(known.where("not held"))

    def raw(model_output: DataFrame) -> DataFrame:
        return model_output.withColumn("raw", vector_to_array("probability")[1])

    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(
        raw(trees.transform(known.where("held")))
    )
    scored = calibration.transform(raw(trees.transform(assembler.transform(described(docs.select("doc_id", text))))))
    # Steps of the calibration hold many scores; a thousandth of the trees' own keeps their order within a step.
    score = 0.999 * F.col("score") + 0.001 * F.col("raw")
    return scored.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from all training, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """The labelled documents that models may learn from."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    labels = maybe_broadcast(labels.where(~held_out(F.col("doc_id"))))
    return docs.join(labels, "doc_id").select("doc_id", "text", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_toxicity(docs, training_labels(spark, data_dir, docs))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
