"""Corpus operators and the pipeline on empty tables, nulls, repeated rows and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from regimeflow.llm import (
    bpe,
    fingerprints,
    language_model,
    mixing,
    neardup,
    repeats,
    scratch,
    secrets,
    sharding,
    toxicity,
    vectors,
)

OPERATORS = {
    "near duplicates": neardup.near_duplicates,
    "mix": mixing.mix_sources,
    "repeat by mix": mixing.repeat_by_mix,
    "shards": lambda docs: sharding.shard_documents(docs, sharding.even_tree(1, 2, 2)),
    "secrets": secrets.secret_spans,
    "redaction": secrets.redact_secrets,
    "repeats": repeats.repeated_spans,
    "without repeats": repeats.remove_repeats,
    "language model": lambda docs: language_model.score_texts(docs, F.lit(True)),
    "fingerprints": fingerprints.edit_fingerprints,
    "encoding": bpe.encode_documents,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, docs.withColumn("toxic", F.lit(1))),
}
#: Operators that return a row for each row they get.
ONE_EACH = set(OPERATORS) - {"repeats", "repeat by mix"}
TEXTS = ["a b c d e f token=abcdefgh", "a b c d e f token=abcdefgh", None, "", " ", "one. two. three"]


def odd_documents(spark):
    """Rows with nulls in every column, repeats, and columns named like those inside the operators."""
    rows = [(i % 4 if i % 5 else None, t, s) for i, (t, s) in enumerate((t, s) for t in TEXTS for s in ("a", None))]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, source string")
    clashing = ["size", "place", "of", "spans", "passes", "component", "text_hash", "doc", "target", "n", "part", "pass"]
    return docs.select("*", *(F.lit(None if c == "of" else 1).alias(c) for c in clashing))


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(spark, name):
    if name == "encoding" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    docs = odd_documents(spark)
    found = OPERATORS[name](docs).collect()
    assert name not in ONE_EACH or len(found) == docs.count()
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_no_vectors(spark):
    table = spark.createDataFrame([(None, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert sorted(r.n_links for r in vectors.near_vectors(table).collect()) == [0, 1, 1]
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_rejected_rows_without_ids_of_their_own(spark, tmp_path):
    # The insult is a made-up word.
    plain = [" ".join(f"{w}{i}" for w in "abcdefghij") for i in range(60)]
    rude = [f"{t} zorkface you zorkface" for t in plain]
    labelled = [(i, t) for i, t in enumerate(plain + rude)]
    spark.createDataFrame([(i, int(i >= 60)) for i, _ in labelled], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean = [(None, "k l m n o p q"), (500, "r s t u v w x")]
    docs = spark.createDataFrame([*labelled, *clean, (None, rude[0]), (500, rude[1])], "doc_id long, text string")
    left = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()
    assert sorted(left, key=str) == sorted([*labelled[:60], *clean], key=str)


def test_one_of_equal_rows_stays(spark):
    a, b, c = ("a b c d e f g", "h i j k l m n", "o p q r s t u")
    rows = [(1, a), (1, a), (None, a), (1, b), (2, b), (None, c), (None, c), (3, None), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(left, key=str) == sorted([(1, a), (1, b), (None, c), (3, None), (4, None), (None, "")], key=str)


def test_pipeline(spark, data_root):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert encoded and {r.doc_id for r in encoded} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(r.n_tokens == len(r.tokens) for r in encoded)
    scratch.release(spark)
