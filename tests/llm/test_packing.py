"""Packed windows hold every token once, as the tokenizer gives them."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regimeflow.llm import packing

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")


def texts():
    """Made-up texts: short, long, blank and null ones, repeats, and a name that the tokenizer has a token for."""
    rng = random.Random(4)
    own = [" ".join(rng.choices(["word", "two,", "été", "42", "\n", "don't"], k=rng.choice([3, 90, 700, 5000]))) for _ in range(60)]
    return [*own, own[0], None, "", "   ", "x" * 20_000, " " * 9_000 + "y", "a<|endoftext|> b", "word " * 60_000]


def test_every_token_is_in_one_full_window(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_TOKENS", 1 << 14)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(1)).withColumn("step", F.lit(None))
    pieces = packing.pack_documents(docs.repartition(3), step_tokens=1 << 13).collect()
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in rows:
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own]).tolist()[:-1]]
        assert {p.doc_tokens for p in own} == {len(ids)}
    steps = defaultdict(int)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own]).tolist()[:-1]]
        assert {p.window for p in own} == {sum(p.length for p in own)} and own[0].window.bit_count() == 1
        steps[own[0].step] += own[0].window
    assert max(steps.values()) <= 1 << 13
    assert sum(p.window < 256 for p in pieces) <= 3 * 8 * 4  # the last tokens of three partitions
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_a_document_is_cut_only_where_nothing_fits():
    def piece(n):
        return packing.Piece(n, n, 0, np.zeros(n, "<u4"))

    windows = list(packing._windows(iter([piece(n) for n in (700, 300, 24, 200, 56, 1000)]), (256, 512, 1024)))
    # The 200 give 24 tokens to the second window; what is left at the end fills ever smaller ones.
    assert [[len(p.ids) for p in w] for w in windows] == [[1000, 24], [700, 300, 24], [56, 72], [64], [32], [8]]
