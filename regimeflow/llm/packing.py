"""Pack documents into token windows of several sizes, without padding.

A document goes to the smallest window that holds it; one that is longer than
the largest fills windows of its own, and its rest is placed like a document.
Windows are packed from the largest size down: each begins with a document of
its size, and the gap behind it is filled with the longest shorter documents
that fit.  Only where none fits is a document cut, so that the window is full.

Windows of one size form steps of equal token counts.  Attention costs grow with
the square of a document's length, so costly and cheap windows are dealt out in
turn and the steps of a size take about the same time.

Each task packs the rows it reads, a bounded number of tokens at a time, and
what doesn't fit yet joins the tokens that follow.  Nothing is shuffled.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regimeflow.llm.bpe import byte_characters
from regimeflow.llm.scratch import limit_batches
from regimeflow.llm.words import text_slices

#: Window sizes in tokens, all powers of two.
WINDOWS = (256, 512, 1024, 2048)
#: Token that ends each document.
END = 1
#: Tokens of a training step.
STEP_TOKENS = 1 << 17
#: Tokens from which a task packs windows at a time; a quarter of them stays for the next, so that there is a choice.
POOL_TOKENS = 1 << 21
#: What a byte-level tokenizer takes for a word: merges never leave it.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are encoded at a time.
SLICE_BYTES = 1 << 20

_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int32()), ("step", pa.int64())]
)


class Piece(NamedTuple):
    """Some adjacent tokens of a document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])


def byte_level_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Gives a text's token ids by a byte-level tokenizer file whose merges are numbered in their order."""
    told = json.loads(definition)
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    byte = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(byte[c] for c in t): i for t, i in told["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("packing", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # about a million blanks in a row are too many for this library's word pattern
            return np.array(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)

    return encode


class Pool:
    """Pieces that wait for a window, found by their length."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[Piece]] = defaultdict(list)
        self.lengths = 0  # bit n tells whether there are pieces of n tokens
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        n = len(piece.ids)
        self.by_length[n].append(piece)
        self.lengths |= 1 << n
        self.tokens += n

    def take(self, most: int) -> Piece | None:
        """A longest piece of up to ``most`` tokens."""
        n = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if n < 1:
            return None
        piece = self.by_length[n].pop()
        if not self.by_length[n]:
            self.lengths ^= 1 << n
        self.tokens -= n
        return piece

    def window(self, size: int) -> list[Piece]:
        """Pieces of ``size`` tokens in all; the pool holds as many.  Only the last may be cut."""
        pieces, gap = [], size
        while gap:
            piece = self.take(gap)
            if piece is None:
                piece, rest = self.take(self.lengths.bit_length()).cut(gap)
                self.add(rest)
            pieces.append(piece)
            gap -= len(piece.ids)
        return pieces


def _windows(pieces: Iterator[Piece], sizes: tuple[int, ...]) -> Iterator[list[Piece]]:
    """Full windows.  The last tokens of all fill ever smaller ones, each half as large or less."""
    pool = Pool()
    for piece in pieces:
        while len(piece.ids) > sizes[-1]:
            full, piece = piece.cut(sizes[-1])
            yield [full]
        pool.add(piece)
        if pool.tokens >= POOL_TOKENS:
            while pool.tokens > POOL_TOKENS // 4:
                yield pool.window(_fitting(pool, sizes))
    while pool.tokens:
        yield pool.window(min(_fitting(pool, sizes), 1 << pool.tokens.bit_length() - 1))


def _fitting(pool: Pool, sizes: tuple[int, ...]) -> int:
    """The smallest window that holds the longest piece."""
    return next(size for size in sizes if size >= pool.lengths.bit_length() - 1)


def _steps(windows: Iterator[list[Piece]], step_tokens: int) -> Iterator[tuple[int, int, list[Piece]]]:
    """Windows with their size and the number of their step."""
    waiting: dict[int, list[tuple[int, list[Piece]]]] = defaultdict(list)
    numbers = count()

    def dealt(size: int, steps: int) -> Iterator[tuple[int, int, list[Piece]]]:
        """Deal the waiting windows to steps from the costliest down, there and back."""
        named = [next(numbers) for _ in range(steps)]
        turns = named + named[::-1]
        for i, (_, pieces) in enumerate(sorted(waiting.pop(size), key=lambda w: -w[0])):
            yield size, turns[i % len(turns)], pieces

    for pieces in windows:
        size = sum(len(p.ids) for p in pieces)
        waiting[size].append((sum(len(p.ids) ** 2 for p in pieces), pieces))
        if len(waiting[size]) * size >= 4 * step_tokens:
            yield from dealt(size, 4)
    for size in sorted(waiting):
        yield from dealt(size, -(-len(waiting[size]) * size // step_tokens))


def pack_documents(
    docs: DataFrame,
    path: str | None = None,
    sizes: tuple[int, ...] = WINDOWS,
    end: int = END,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """The documents' tokens in windows of the given ``sizes``.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    ``path`` names a byte-level tokenizer file that the driver can read.  Each
    document's tokens are followed by ``end``, so a null or blank text has at
    least that one.  Repeated rows are packed each.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (its place
    among the document's tokens), ``length``, ``ids`` (little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id``, ``offset`` (its place there),
    ``window`` (the sequence's size) and ``step``, the training step that the
    sequence belongs to.  Every token is in one piece and every window is full.
    The last tokens of each partition of ``docs`` may fill smaller windows, also
    powers of two.  What is packed together depends on the order of the rows.
    """
    if any(size & (size - 1) for size in sizes):
        raise ValueError("window sizes must be powers of two")
    limit_batches(docs.sparkSession)
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    sizes = tuple(sorted(sizes))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(definition.value)

        def pieces() -> Iterator[Piece]:
            for batch in text_slices(batches, "text", SLICE_BYTES):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    ids = np.append(encode(text), end).astype("<u4")
                    yield Piece(doc_id, len(ids), 0, ids)

        # Sequences and steps of different tasks differ in their upper bits.
        base = TaskContext.get().partitionId() << 40
        windows = enumerate(_steps(_windows(pieces(), sizes), step_tokens), base)
        for some in batched(windows, 256):
            rows = []
            for sequence, (size, step, parts) in some:
                offset = 0
                for p in parts:
                    n = len(p.ids)
                    rows.append((p.doc_id, p.start, n, p.ids.tobytes(), p.doc_tokens, sequence, offset, size, base + step))
                    offset += n
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(
        packed,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step long",
    )


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of the whole ``documents`` table, with a checksum of their tokens."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step"
    )
