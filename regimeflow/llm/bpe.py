"""Encode texts with a word-based BPE vocabulary, and decode tokens, as streams.

Merges never cross the words that the vocabulary's split pattern finds.  Within
a word, what follows can only change the tokens a bounded way back: a merge at
the right edge takes or makes a token that a later merge wanted, and that one
the next, each further down the merge list.  The longest such chain gives the
lookahead behind which tokens are final, so even an endless word is encoded
with a window of constant size.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from regimeflow.llm.scratch import limit_batches
from regimeflow.llm.words import text_slices

#: Encoded chunks of text that a task remembers; it starts anew when there are more.
REMEMBERED = 150_000
#: Chunks between two blanks that are encoded before their tokens are handed on.
AT_A_TIME = 50_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print in Latin-1 stand for themselves, the others in turn for
    the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class MergeList:
    """The vocabulary, merges and split pattern of a tokenizer file, and the lookahead that they need."""

    def __init__(self, definition: str) -> None:
        told = json.loads(definition)
        model = told["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        self.inner, self.last = ([ids[c + end] for c in byte_characters()] for end in ("", suffix))
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.made = [ids[a + b] for a, b in model["merges"]]
        self.split = regex.compile(told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.lookahead = self._lookahead()
        self.window = 2 * self.lookahead + max(len(t) for t in ids)

    def _lookahead(self) -> int:
        """Symbols that must follow a token before it is final.

        ``reach[t]`` is how far back a change can go that starts with token t
        at its edge, by the merges behind the current one in the list.  A merge
        of a and t takes in a, and then either the merged token or the a that was
        left alone stands at the edge.  A merge of t and b only replaces t there.
        """
        size = dict.fromkeys([*self.inner, *self.last], 1)
        for (a, b), ab in zip(self.ranks, self.made):
            size[ab] = size[a] + size[b]
        reach = dict.fromkeys(size, 0)
        for (a, b), ab in zip(reversed(self.ranks), reversed(self.made)):
            taken = size[a] + max(reach[a], reach[ab])
            reach[a] = max(reach[a], reach[ab])
            reach[b] = max(reach[b], taken)
        return 1 + max(reach[s] for s in (*self.inner, *self.last))

    def merged(self, symbols: list[int]) -> list[int]:
        """Apply the merges to symbols, the first of the list first and each from left to right."""
        rank, none = self.ranks.get, len(self.made)
        ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            symbols[i : i + 2] = [self.made[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), none)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), none)
        return symbols

    def word(self, word: str) -> Iterator[int]:
        """The tokens of a word, each as soon as no later symbol can change it."""
        data = word.encode()
        at, n = 0, len(data)
        while n - at > self.window:
            final = at + self.window - self.lookahead
            for token in self.merged([self.inner[b] for b in data[at : at + self.window]]):
                if at + self.size(token) > final:
                    break
                at += self.size(token)
                yield token
        yield from self.merged([*(self.inner[b] for b in data[at:-1]), self.last[data[-1]]])

    def size(self, token: int) -> int:
        """Symbols of a token inside a word."""
        return len(self.tokens[token])


class Encoder:
    """Encodes texts chunk by chunk and remembers the tokens of chunks that it has seen."""

    def __init__(self, merges: MergeList) -> None:
        self.merges = merges
        self.seen: dict[str, bytes] = {}
        self.special = regex.compile("|".join(map(regex.escape, merges.special))) if merges.special else None

    def encode(self, text: str) -> Iterator[bytes]:
        """The token ids of a text in turn, as little-endian 32-bit integers, some at a time.

        Special tokens in the text are recognised before it is normalised: to
        composed characters, single blanks and lower case.
        """
        at = 0
        for found in self.special.finditer(text) if self.special and "<" in text else ():
            yield from self._plain(text[at : found.start()])
            yield _packed([self.merges.special[found[0]]])
            at = found.end()
        yield from self._plain(text[at:] if at else text)

    def _plain(self, text: str) -> Iterator[bytes]:
        if not text.isascii():
            # A capital sigma has one lower case here, wherever it stands in a word.
            text = unicodedata.normalize("NFC", text).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
        # split() takes four control characters for blanks that are none here.
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
        chunks = regex.split(r"\p{White_Space}+", text.lower()) if odd else text.lower().split()
        for i in range(0, len(chunks), AT_A_TIME):
            some = chunks[i : i + AT_A_TIME]
            if len(self.seen) > REMEMBERED:
                self.seen.clear()
            for chunk in set(some).difference(self.seen):
                self.seen[chunk] = b"".join(map(self._word, self.merges.split.findall(chunk)))
            yield b"".join(map(self.seen.__getitem__, some))

    def _word(self, word: str) -> bytes:
        known = self.seen.get(word)
        if known is None:
            known = self.seen[word] = _packed(list(self.merges.word(word)))
        return known


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class Decoder:
    """Turns token ids into text as they come.

    The vocabulary file names no decoder, so tokens are written as they stand in
    it, with a blank between two; the state is whether one has been written.
    """

    def __init__(self, merges: MergeList) -> None:
        self.tokens = merges.tokens
        self.begun = False

    def feed(self, ids: Iterable[int]) -> str:
        """The text that some more tokens add."""
        text = " ".join(map(self.tokens.__getitem__, ids))
        if text and self.begun:
            text = " " + text
        self.begun = self.begun or bool(text)
        return text


class PlainDecoder:
    """Turns token ids into readable text as they come, with a blank behind each word.

    Bytes that don't yet complete a character wait for the next token.
    """

    def __init__(self, merges: MergeList, suffix: str = "</w>") -> None:
        byte = {c: b for b, c in enumerate(byte_characters())}
        self.bytes = {
            i: t.encode() if t in merges.special else bytes(byte[c] for c in t.removesuffix(suffix)) + b" " * t.endswith(suffix)
            for i, t in merges.tokens.items()
        }
        self.waiting = b""

    def feed(self, ids: Iterable[int]) -> str:
        """The text that some more tokens complete."""
        data = self.waiting + b"".join(map(self.bytes.__getitem__, ids))
        # A character's first byte tells its length; one that lacks bytes is among the last three.
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                if back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4):
                    cut -= back
                break
            if lead < 0x80:
                break
        self.waiting = data[cut:]
        return data[:cut].decode(errors="replace")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _for_each_text(docs: DataFrame, path: str | None, columns: dict[str, str], row: Callable) -> DataFrame:
    """``doc_id`` and the columns that ``row(text, encoder)`` gives for each document.

    The driver reads the vocabulary file and sends its text along.
    """
    limit_batches(docs.sparkSession)
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kinds = [to_arrow_type(_parse_datatype_string(kind)) for kind in columns.values()]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(MergeList(definition.value))
        for batch in text_slices(batches, "text"):
            rows = [row(text, encoder) for text in batch.column("text").to_pylist()]
            made = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], ["doc_id", *columns])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encoded, ", ".join(f"{n} {k}" for n, k in {"doc_id": "long", **columns}.items()))


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the ``tokens`` of each document's whole text.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    ``path`` names a tokenizer file that the driver can read.  A null or blank
    text has no tokens.  Equal rows give equal rows.
    """

    def row(text: str, encoder: Encoder) -> tuple:
        ids = np.frombuffer(b"".join(encoder.encode(text)), "<i4")
        return len(ids), ids

    return _for_each_text(docs, path, {"n_tokens": "long", "tokens": "array<int>"}, row)


def encoding_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, and the SHA-256 of each document's token ids and of the text they decode to.

    As ``encode_documents``, but tokens are hashed and decoded as they come, so
    no text's tokens are ever held together.  Ids count as little-endian 32-bit
    integers, the decoded text as UTF-8.
    """

    def row(text: str, encoder: Encoder) -> tuple:
        count, of_ids, of_text, decoder = 0, hashlib.sha256(), hashlib.sha256(), Decoder(encoder.merges)
        for ids in encoder.encode(text):
            count += len(ids) // 4
            of_ids.update(ids)
            of_text.update(decoder.feed(np.frombuffer(ids, "<u4").tolist()).encode())
        return count, of_ids.hexdigest(), of_text.hexdigest()

    columns = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return _for_each_text(docs, path, columns, row)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the encoded and decoded texts of the whole ``documents`` table."""
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
