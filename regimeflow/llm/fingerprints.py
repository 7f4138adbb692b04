"""Document fingerprints from prefix polynomial hashes.

A text's prefix hashes are running sums of its characters times powers of a
base, modulo a prime.  Their differences give the hash of any span, and those
of two joined texts follow from the texts' own, without reading a character
again.  A fingerprint keeps the hash of the whole text and, at about 32 evenly
spaced places, the hashes of what stands before the place counted from the
front and behind the place counted from the back.  So two fingerprints show how
far their texts agree from either end: a binary search over the common places,
as what agrees up to a place agrees up to every earlier one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.words import text_slices

#: Places in a fingerprint, at most; at least half as many unless the text is shorter.
PLACES = 32
#: The two moduli, primes under 2**31 so that products fit 64 bits, with a base for each.
PRIMES, BASES = (2147483647, 2147483629), (911382323, 972663749)
#: Characters of a hash in a fingerprint.
DIGITS = 8


class Powers:
    """Powers of the bases and of their inverses, as far as texts have needed them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones((2, 1), np.uint64)

    def reach(self, n: int) -> None:
        """Make the powers 0 to ``n`` available."""
        while self.up.shape[1] <= n:
            m = self.up.shape[1]
            self.up, self.down = (
                np.stack([
                    np.append(known[k], known[k] * np.uint64(pow(BASES[k], sign * m, PRIMES[k])) % np.uint64(PRIMES[k]))
                    for k in range(2)
                ])
                for known, sign in ((self.up, 1), (self.down, -1))
            )


_MODULI = np.array(PRIMES, np.uint64)[:, None]


def prefix_hashes(text: str, powers: Powers) -> np.ndarray:
    """Under both primes, the hash of each prefix of a text, from the empty one to the whole."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    powers.reach(len(codes))
    sums = np.zeros((2, len(codes) + 1), np.uint64)
    np.cumsum(codes * powers.up[:, : len(codes)] % _MODULI, axis=1, out=sums[:, 1:])
    return sums % _MODULI


def joined(a: np.ndarray, cut: int, b: np.ndarray, powers: Powers) -> Callable[[np.ndarray], np.ndarray]:
    """The prefix hashes, by place, of the first ``cut`` characters of one text followed by another text."""

    def at(places: np.ndarray) -> np.ndarray:
        behind = np.maximum(places - cut, 0)
        return (a[:, np.minimum(places, cut)] + b[:, behind] * powers.up[:, cut : cut + 1]) % _MODULI

    return at


def fingerprint(size: int, at: Callable[[np.ndarray], np.ndarray], powers: Powers) -> str:
    """The fingerprint of a text of ``size`` characters whose prefix hashes ``at`` gives.

    It reads ``size:step:whole:front:back`` in hexadecimal, where front and back
    hold a hash for each multiple of ``step``.
    """
    step = 1 << (max(size - 1, 0) // PLACES).bit_length()
    places = np.arange(step, size + 1, step)
    powers.reach(size)
    whole = at(np.array([size]))
    starts = size - places
    back = (whole + _MODULI - at(starts)) % _MODULI * powers.down[:, starts] % _MODULI
    front, back = ((h[0] ^ h[1] << np.uint64(1)).astype(">u4").tobytes().hex() for h in (at(places), back))
    return f"{size:x}:{step:x}:{int(whole[0, 0]) << 32 | int(whole[1, 0]):016x}:{front}:{back}"


def likeness(one: str, other: str) -> float:
    """The share of the longer text that agrees from the front or the back, by the fingerprints alone."""
    if one == other:
        return 1.0
    a, b = one.split(":"), other.split(":")
    sizes = int(a[0], 16), int(b[0], 16)
    steps = int(a[1], 16), int(b[1], 16)
    step = max(steps)
    agree = sum(_common_extension(a[k], b[k], step // steps[0], step // steps[1]) for k in (3, 4)) * step
    return min(agree, *sizes) / max(sizes)


def _common_extension(a: str, b: str, every_a: int, every_b: int) -> int:
    """The places up to which two rows of hashes agree, where a row holds one hash for each place or more."""
    low, high = 0, min(len(a) // every_a, len(b) // every_b) // DIGITS
    while low < high:
        mid = (low + high + 1) // 2
        i, j = (mid * every_a - 1) * DIGITS, (mid * every_b - 1) * DIGITS
        if a[i : i + DIGITS] == b[j : j + DIGITS]:
            low = mid
        else:
            high = mid - 1
    return low


def with_successors(docs: DataFrame, parts: int) -> DataFrame:
    """Documents in order of their ids, each part followed by the first document of the next.

    Part bounds are ids that exist, so a document that opens a part is known by
    its id and is sent to the part before as well, marked ``extra`` and behind
    all others.  The last part gets the first document of all.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))  # rows without an id come first
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    cuts = [i / parts for i in range(1, parts)] or [0.5]
    least, inner = docs.agg(F.min("place"), F.percentile_approx("place", cuts)).first()
    if least is None:
        return docs.withColumn("extra", F.lit(0))
    bounds = np.unique([least, *(inner if parts > 1 else [])]).astype(np.int64)

    @F.pandas_udf("array<int>")
    def parts_of(places: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, places, "right") - 1
        opens = bounds[own] == places
        return pd.Series([[p, (p - 1) % len(bounds)] if first else [p] for p, first in zip(own, opens)])

    return (
        docs.withColumn("parts", parts_of("place"))
        .select("doc_id", "text", "place", F.posexplode("parts").alias("extra", "part"))
        .repartitionById(len(bounds), "part")
        .sortWithinPartitions("extra", "place", "text")
    )


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose end gives way to the next document's start.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    In the edited text the last quarter of the characters, rounded down, is
    replaced by as many from the start of the next document by ``doc_id``, or by
    all it has; the last document is followed by the first.  Returns one row per
    row of ``docs``: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to the
    edited and to the next text.  A null text is empty.  Rows that share an id
    follow each other by text; rows without one come first.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_successors(docs, parts).select("doc_id", "text", "extra").mapInArrow(
        _fingerprinted,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = Powers()

    def read() -> Iterator[tuple]:
        """Each document with its hashes, up to the first that belongs to the next part."""
        for batch in text_slices(batches, "text"):
            for doc_id, text, extra in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = prefix_hashes(text, powers)
                yield doc_id, text, hashes, fingerprint(len(text), lambda at, h=hashes: h[:, at], powers)
                if extra:
                    return

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    rows = []
    for (doc_id, text, hashes, own), (_, after, next_hashes, next_own) in pairwise(read()):
        cut = len(text) - len(text) // 4
        head = min(len(text) - cut, len(after))
        edited = fingerprint(cut + head, joined(hashes, cut, next_hashes, powers), powers)
        digest = hashlib.sha256((text[:cut] + after[:head]).encode()).hexdigest()
        rows.append((doc_id, len(text), digest, own, edited, likeness(own, edited), likeness(own, next_own)))
        if len(rows) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return edit_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
