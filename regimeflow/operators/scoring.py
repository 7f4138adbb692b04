"""Distributed scoring of texts with a supplied three-class tone model.

The model is any callable ``texts -> [(label, confidence), ...]``.  Texts are
sent in Arrow batches through an iterator pandas UDF, so a model is loaded
once per task and called on whole batches.  A batch that raises is retried
row by row, and only rows that still fail get the neutral 0.5 fallback.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Scorer = Callable[[list], list]


def _score_batch(model, texts: list) -> list:
    try:
        out = list(model(texts))
        if len(out) == len(texts):
            return out
    except Exception:  # a bad text fails the batch; retry one by one below
        pass
    res = []
    for t in texts:
        try:
            res.append(list(model([t]))[0])
        except Exception:
            res.append((None, None))
    return res


def model_score_column(text: Column, make_model: Callable[[], Scorer], batch_size: int = 64) -> Column:
    """struct<label string, confidence double> of each text under the supplied model."""

    @F.pandas_udf("label string, confidence double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = make_model()
        for s in batches:
            texts = s.fillna("").tolist()
            labels, confs = [], []
            for i in range(0, len(texts), batch_size):
                for lab, conf in _score_batch(model, texts[i:i + batch_size]):
                    labels.append(lab)
                    confs.append(conf)
            yield pd.DataFrame({"label": labels, "confidence": confs})

    return score(text)


class WordListModel:
    """Offline stand-in tone model: label and confidence from weighted terms."""

    def __init__(self, weights: dict):
        import regex

        self.weights = weights
        self.word = regex.compile(r"\p{L}+")

    def __call__(self, texts):
        out = []
        for t in texts:
            pos = neg = 0.0
            for w in self.word.findall(t.lower()):
                v = self.weights.get(w)
                if v is not None:
                    if v > 0:
                        pos += v
                    else:
                        neg -= v
            if pos + neg == 0:
                out.append(("neutral", 0.5))
            elif pos > neg:
                out.append(("positive", pos / (pos + neg)))
            elif neg > pos:
                out.append(("negative", neg / (pos + neg)))
            else:
                out.append(("neutral", 0.5))
        return out
