"""Remove passages that repeat across documents, wherever they begin and end in the running text.

Texts are cut into units at line breaks and sentence ends, and also between
pairs of words that a hash picks.  Such a cut depends on nothing but the two
words, so a copied passage is cut alike in every document, even where it is
spliced into the middle of a sentence.

Runs of adjacent units that just reach the least number of words are hashed,
and equal hashes are grouped over all documents: the occurrence in the document
with the smallest id stays, and the others are repeats.  As a run has to repeat
as a whole, short phrases that anyone may write stay where they are, also
several in a row, while the short sentences inside a copied passage go with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.llm.words import mix, text_slices

#: Words that a repeated passage has at least.
LEAST_WORDS = 12
#: One in so many pairs of adjacent words has a cut between them, besides those at the ends of sentences.
CUT_PAIRS = 8
#: Bytes of text that are cut at a time.
SLICE_BYTES = 1 << 20

_ENDS = np.array([ord(c) for c in "\n.!?"], np.uint32)
_M = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "doc_id long, at int, upto int, start int, end int, again boolean, digest long"


def repeated_spans(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The passages to remove from each document, with their places in its text.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Texts are compared by their words alone, without case, digits and signs.
    Returns one row per removed passage of ``least_words`` words or more:
    ``doc_id``, ``start`` and ``end`` (code points, end exclusive), ``n_words``
    and ``first_doc_id``, the document where the passage's first words occur
    first: that with the smallest ``doc_id``.

    A passage that begins or ends within a sentence is found from its first cut
    to its last, so a few words at such an end may stay.

    Null and blank texts have no passages.  Rows without ``doc_id`` are left out.
    Rows that repeat a ``doc_id`` are taken for one document, and what they share stays.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    runs = texts.mapInArrow(lambda batches: _runs(batches, least_words), _RUNS)
    first = F.min("doc_id").alias("first")
    repeated = runs.groupBy("digest").agg(first, F.count("*").alias("n")).where("n > 1").select("digest", "first")
    repeats = runs.join(repeated, "digest").where("again or doc_id != first")
    in_text = Window.partitionBy("doc_id").orderBy("at", "upto")
    before = F.max("upto").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("at") <= before, 0).otherwise(1)
    return (
        repeats.withColumn("begins", begins)
        .withColumn("passage", F.sum("begins").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("upto") - F.min("at")).cast("long").alias("n_words"),
            F.min_by("first", F.struct("at", "upto")).alias("first_doc_id"),
        )
        .drop("passage")
    )


@cache
def _letters() -> np.ndarray:
    """For each code point its lower case if it is a letter, else 0."""
    chars = map(chr, range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalnum() and not c.isdecimal() else 0 for c in chars], np.uint32)


def _runs(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """The shortest runs of whole units with ``least_words`` words from each unit on, and up to each unit.

    ``again`` tells whether the same words are a run further up in the text.
    """
    names = ["doc_id", "at", "upto", "start", "end", "again", "digest"]
    for batch in text_slices(batches, "text", SLICE_BYTES):
        texts = batch.column("text").to_pylist()
        codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        text_at = np.cumsum([0, *(len(t) + 1 for t in texts)])
        lower = _letters()[codes]
        edges = np.flatnonzero(np.diff(lower > 0, prepend=False))  # a line break is last, so they come in pairs
        start, end = edges[::2], edges[1::2]
        if not len(start):
            continue
        size = end - start
        letters = np.flatnonzero(lower)
        place = letters - np.repeat(start, size)
        spelt = mix(lower[letters].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(21)) * _M)
        words = mix(np.add.reduceat(spelt, np.cumsum(size) - size))

        # Units, as the numbers of their first words; one more entry at the end.
        signs = np.append(0, np.cumsum(np.isin(codes, _ENDS)))
        cut = signs[start[1:]] > signs[end[:-1]]
        cut |= mix(words[:-1] * _M + words[1:]) % np.uint64(CUT_PAIRS) == 0
        units = np.concatenate([[0], np.flatnonzero(cut) + 1, [len(words)]])
        onward = np.searchsorted(units, units[:-1] + least_words)
        back = np.searchsorted(units, units[1:] - least_words, "right") - 1
        each = np.arange(len(units) - 1)
        pairs = np.concatenate([each * len(units) + onward, back * len(units) + each + 1])
        pairs = np.unique(pairs[np.concatenate([onward < len(units), back >= 0])])
        at, upto = units[pairs // len(units)], units[pairs % len(units)]
        doc = np.searchsorted(text_at, start[at], "right") - 1
        inside = end[upto - 1] <= text_at[doc + 1]
        at, upto, doc = at[inside], upto[inside], doc[inside]

        digests = _digests(words, at, upto)
        again = np.ones(len(at), bool)
        again[np.unique(mix(digests + doc.astype(np.uint64) * _M), return_index=True)[1]] = False
        word_at = np.searchsorted(start, text_at)
        columns = [at - word_at[doc], upto - word_at[doc], start[at] - text_at[doc], end[upto - 1] - text_at[doc]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc)), *(pa.array(c.astype(np.int32)) for c in columns),
             pa.array(again), pa.array(digests.view(np.int64))],
            names,
        )


def _digests(words: np.ndarray, at: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """A hash of the words of each run, in their order."""
    total, rows, place = (upto - at).astype(np.uint64), np.arange(len(at)), at.copy()
    while len(rows):
        total[rows] = mix(total[rows] * _M + words[place[rows]])
        place[rows] += 1
        rows = rows[place[rows] < upto[rows]]
    return total


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without their repeated passages; all rows and columns are kept.

    Documents without repeats stay as they are, null texts included.  Only
    documents with repeats have their texts cut.
    """
    spans = repeated_spans(docs, least_words).groupBy(F.col("doc_id").alias("of"))
    spans = spans.agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    rows, text = docs.select(F.struct("*").alias("doc")), F.col("doc.text")
    begins = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length(text)))
    kept = F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(text, a + 1, b - a)), "")
    left = F.when(F.col("spans").isNull(), text).otherwise(kept)
    joined = rows.join(spans, F.col("doc.doc_id") == F.col("of"), "left")
    return joined.select(F.col("doc").withField("text", left).alias("doc")).select("doc.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated passages of the whole ``documents`` table."""
    return repeated_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
