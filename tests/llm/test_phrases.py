"""Collocations against counts of all runs of words, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from regimeflow.llm import phrases


def counted_plainly(rows, least, covered=80, listed=2000):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, of in counts.items():
        phrases_of = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in phrases_of.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i : i + n]] = max(around[p[i : i + n]], a)
        found = []
        for p, a in phrases_of.items():
            if not around[p] or 100 * around[p] < covered * a:
                score, cut = min((2_000_000 * a // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:listed], 1):
            out.append((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def texts(seed):
    """Texts of few words with a passage that many share, one very frequent word, and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["the", "The", "cat", "été", "a", "b", "c", "x" * 40, "İ", "7"]
    rows = []
    for i in range(120):
        words = rng.choices(vocabulary, [30, 5, 4, 3, 3, 2, 2, 1, 1, 1], k=rng.randint(0, 60))
        signs = rng.choices([" ", "  ", "\t", ", ", ".", "\n", "\x0c"], [30, 2, 2, 2, 1, 1, 1], k=len(words))
        own = "".join(w + s for w, s in zip(words, signs))
        rows.append((own + ("over and over again" if i % 3 else ""), ["en", "de", None, "und"][i % 4]))
    return [*rows, *rows[:5], (None, "en"), ("", None), (" .,", "fr"), ("the the " * 3000, "en")]


@pytest.mark.parametrize("pointers", [1 << 20, 40])
def test_collocations(spark, monkeypatch, pointers):
    """With few pointers for a task, frequent words, pairs and runs of three are all sent on by the next word."""
    monkeypatch.setattr(phrases, "POINTERS", pointers)
    rows = texts(1)
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("words", F.lit(1)).withColumn("n", F.lit(None))
    got = sorted(tuple(r) for r in phrases.collocations(docs, least=5).collect())
    assert got == counted_plainly(rows, 5)
    few = sorted(tuple(r) for r in phrases.collocations(docs, least=5, listed=3).collect())
    assert few == counted_plainly(rows, 5, listed=3)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_equal_parts():
    random = np.random.default_rng(2)
    suffixes = random.integers(0, 5, (4, 2000), dtype=np.uint64)
    for i in range(1, 4):
        suffixes[i][suffixes[i - 1] == 0] = 0
    want = Counter(tuple(s[:n]) for s in suffixes.T.tolist() for n in range(2, 5) if s[n - 1])
    got = {tuple(run.tolist()): n for run, n in phrases.equal_parts(suffixes, 2, 30)}
    assert got == {run: n for run, n in want.items() if n >= 30}
