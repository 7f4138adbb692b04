"""Mine collocations: phrases of a few words that stand together more often than their parts suggest.

A suffix pointer is a place in a text and stands for the words from there on.
All pointers with the same leading words are sent to one task, which sorts them
by a multikey quicksort: the word at the current depth splits pointers into
lower, equal and higher ones, and only the equal ones go on to the next word.
The size of an equal part is the count of a phrase in the whole corpus.  A part
with fewer pointers than a phrase must have is left unsorted, as no phrase in
it can reach that count.

Some words lead too many pointers for one task.  Their pointers are sent by two
leading words, or by three if two are still too common.  The common runs
themselves are few, and are counted by sums over all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.llm.scratch import limit_batches, stored
from regimeflow.llm.words import mix, split_words, text_slices, word_hashes
from regimeflow.session import maybe_broadcast, spread_groups

#: Words of a phrase at most, and its occurrences at least.
LONGEST, LEAST = 4, 30
#: A phrase is dropped for a longer one around it that occurs at least this often, in percent of its own count.
COVERED = 80
#: Phrases listed for each language.
LISTED = 2_000
#: Pointers with the same leading words that go to one task.  The common leading words of a corpus of n words
#: are fewer than n / POINTERS, and every task gets their list.
POINTERS = 1 << 18
#: Bytes of text that are read at a time, and words whose pointers are dealt at a time.
SLICE_BYTES, DEALT_WORDS = 2 << 20, 1 << 19
#: A word that is at least one in so many gets a short number.  There are no more such words, and every task has them.
NUMBERED = 1 << 20
#: Bits, as a power of two, of the table that tells which words are frequent enough for a phrase.
SIEVE_BITS = 26

_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_APART = _BREAKS | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
_M = np.uint64(0x9E3779B97F4A7C15)


def _read(batch: pa.RecordBatch) -> tuple:
    """The words of a batch of texts, a hash of each word in its language, each word's text, and each text's language."""
    words = split_words(batch.column("text"), _APART)
    langs = batch.column("lang").dictionary_encode()
    names = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in langs.dictionary.to_pylist()]
    owner = np.repeat(np.arange(len(batch)), words.counts)
    of_text = np.array(names, np.uint64)[langs.indices.to_numpy()]
    return words, mix(word_hashes(words) ^ of_text[owner]) | np.uint64(1 << 63), owner, of_text


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", SLICE_BYTES):
        _, hashes, owner, of_text = _read(batch)
        found, at, times = np.unique(hashes, return_index=True, return_counts=True)
        columns = found.view(np.int64), of_text[owner[at]].view(np.int64), times
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "lang", "n"])


def _spelt_words(batches: Iterator[pa.RecordBatch], sieve: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The words that are frequent enough for a phrase, and the names of their languages."""
    for batch in text_slices(batches, "text", SLICE_BYTES):
        words, hashes, owner, _ = _read(batch)
        found, at = np.unique(hashes, return_index=True)
        found, at = (x[_passes(sieve, found)] for x in (found, at))
        data = words.data.tobytes()
        spelt = [data[i:j] for i, j in zip(words.start[at].tolist(), words.end[at].tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), batch.column("lang").take(pa.array(owner[at])), pa.array(spelt, pa.binary()).cast(pa.string())],
            ["hash", "name", "word"],
        )


def _passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether words may be frequent: all frequent ones are let through, and few others."""
    slot = hashes & np.uint64((1 << SIEVE_BITS) - 1)
    return sieve[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1


class Numbers:
    """Short numbers for frequent words, from 1 for the most frequent.  They take little room where pointers are packed."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Keys, replaced by numbers where there are any."""
        if not len(self.keys):
            return keys
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, (self.order[at] + 1).astype(np.uint64), keys)


def _frequent_runs(batches: Iterator[pa.RecordBatch], sieve: np.ndarray, numbers: Numbers) -> Iterator[bytes]:
    """All words in turn, by number or key, with one 0 wherever a piece ends or words stand that are too rare for a phrase."""
    for batch in text_slices(batches, "text", SLICE_BYTES):
        words, hashes, owner, _ = _read(batch)
        if not len(hashes):
            continue
        keys = np.where(_passes(sieve, hashes), numbers.of(hashes), np.uint64(0))
        signs = np.append(0, np.cumsum(_BREAKS[words.data], dtype=np.int32))
        apart = (signs[words.start[1:]] > signs[words.end[:-1]]) | (owner[1:] != owner[:-1])
        keys = np.insert(keys, np.flatnonzero(apart) + 1, 0)
        keys = keys[(keys != 0) | (np.append(1, keys[:-1]) != 0)]
        yield keys.tobytes()


def _pointers(texts: Iterator[bytes], common: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words that each pointer stands for, a row for each depth, and how many of them lead it to its task.

    ``common[i]`` has the sorted hashes of runs of i + 1 words that are too common to lead.
    """
    for some in _together(texts, 8 * DEALT_WORDS):
        keys = np.frombuffer(some, np.uint64)
        ahead = np.append(keys, np.zeros(LONGEST, np.uint64))
        at = np.flatnonzero((keys != 0) & (ahead[1 : len(keys) + 1] != 0))
        suffixes = np.stack([ahead[at + i] for i in range(LONGEST)])
        for i in range(1, LONGEST):
            suffixes[i][suffixes[i - 1] == 0] = 0
        leading = np.ones(suffixes.shape[1], np.int8)
        for depth, known in enumerate(common, 1):
            leading += (leading == depth) & np.isin(_run_hash(suffixes[:depth]), known)
        yield suffixes, leading


def _together(texts: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Join byte strings until they have a size.  Each ends with eight zeros, so that nothing runs on."""
    held, n = [], 0
    for data in texts:
        held += [data, bytes(8)]
        n += len(data)
        if n >= size:
            yield b"".join(held)
            held, n = [], 0
    if held:
        yield b"".join(held)


def _run_hash(run: np.ndarray) -> np.ndarray:
    """A hash of each column of words."""
    return reduce(lambda h, word: mix(h * _M + word), run, np.zeros(run.shape[1], np.uint64))


def _heavy_runs(texts: Iterator[bytes], common: list[np.ndarray], share: float) -> Iterator[pa.RecordBatch]:
    """Hashes of the runs, one word longer than the last common ones, that have a share of the pointers dealt together."""
    size = len(common) + 1
    for suffixes, leading in _pointers(texts, common):
        runs = suffixes[:size, (leading == size) & (suffixes[size - 1] != 0)]
        found, times = np.unique(_run_hash(runs), return_counts=True)
        heavy = times >= share * suffixes.shape[1]
        yield pa.RecordBatch.from_arrays([pa.array(found[heavy].view(np.int64)), pa.array(times[heavy])], ["run", "n"])


def _common_runs(texts: Iterator[bytes], common: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often the common runs of two words or more occur, and the longest runs behind common ones."""
    for suffixes, leading in _pointers(texts, common):
        for size in range(2, LONGEST + 1):
            runs = suffixes[:size, (leading > min(size, LONGEST - 1)) & (suffixes[size - 1] != 0)]
            _, at, times = np.unique(_run_hash(runs), return_index=True, return_counts=True)
            yield _counted(runs[:, at], times)


def _counted(runs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """Rows of runs, one in each column, with their counts."""
    size, n = runs.shape
    flat = pa.array(np.ascontiguousarray(runs.T).reshape(-1).view(np.int64))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * size), flat)
    return pa.RecordBatch.from_arrays([lists, pa.array(times.astype(np.int64))], ["words", "n"])


def _pack(suffixes: np.ndarray) -> bytes:
    """Compressed suffixes, the lowest bytes of all words first: the higher bytes of short numbers are all 0."""
    return pa.compress(np.ascontiguousarray(suffixes.reshape(-1, 1).view(np.uint8).T).tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, LONGEST * 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).reshape(LONGEST, n)


def _dealt(texts: Iterator[bytes], common: list[np.ndarray], tasks: int) -> Iterator[pa.RecordBatch]:
    """Pointers packed by the task that their leading words name; it has a number for each count of leading words."""
    for suffixes, leading in _pointers(texts, common):
        for lead in range(1, LONGEST):
            some = suffixes[:, (leading == lead) & (suffixes[max(lead, 2) - 1] != 0)]
            hashes = _run_hash(some[:lead]) >> np.uint64(32)
            order = np.argsort(hashes)  # equal words stand together and pack well
            some, task = some[:, order], (hashes[order] * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.diff(task, prepend=-1))
            packed = [_pack(some[:, i:j]) for i, j in zip(starts, np.append(starts[1:], len(task)))]
            sizes = np.diff(np.append(starts, len(task)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(starts), lead, np.int32)), pa.array(task[starts]), pa.array(sizes),
                 pa.array(packed, pa.binary())],
                ["lead", "task", "n", "suffixes"],
            )


def equal_parts(suffixes: np.ndarray, shortest: int, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Runs of ``shortest`` words or more that ``least`` suffixes or more begin with, and their number.

    ``suffixes`` holds a suffix in each column; 0 ends it.
    """
    parts = [(np.arange(suffixes.shape[1]), 0)]
    while parts:
        pointers, depth = parts.pop()
        words = suffixes[depth][pointers]
        pivot = np.sort(words[:: len(words) // 9 + 1])[(len(words) - 1) // (len(words) // 9 + 1) // 2]
        lower, higher = words < pivot, words > pivot
        parts.extend((pointers[side], depth) for side in (lower, higher) if np.count_nonzero(side) >= least)
        equal = pointers[~(lower | higher)]
        if pivot and len(equal) >= least:
            if depth + 1 >= shortest:
                yield suffixes[: depth + 1, equal[0]], len(equal)
            if depth + 1 < len(suffixes):
                parts.append((equal, depth + 1))


def _sorted_counts(table: pa.Table, least: int) -> pa.Table:
    """The phrases of one task's pointers."""
    sizes = table.column("n").to_numpy()
    suffixes = np.empty((LONGEST, sizes.sum()), np.uint64)
    for n, end, data in zip(sizes, np.cumsum(sizes), table.column("suffixes")):
        suffixes[:, end - n : end] = _unpack(data.as_py(), n)
    found = list(equal_parts(suffixes, max(table.column("lead")[0].as_py(), 2), least))
    return pa.table(
        {"words": pa.array([run.view(np.int64) for run, _ in found], pa.list_(pa.int64())),
         "n": pa.array([n for _, n in found], pa.int64())}
    )


def _sieve(words: DataFrame, least: int) -> np.ndarray:
    """A table of fixed size with a bit set for each frequent word."""
    slot = f"hash & {(1 << SIEVE_BITS) - 1}"
    bits = words.where(F.col("n") >= least).groupBy(F.expr(f"shiftright({slot}, 6)").alias("at"))
    bits = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toPandas()  # at most 2**20 rows
    sieve = np.zeros(1 << SIEVE_BITS - 6, np.uint64)
    sieve[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return sieve


def _phrase_counts(docs: DataFrame, words: DataFrame, total: int, sent: Broadcast, least: int) -> DataFrame:
    """``words`` and ``n`` of each phrase of two words or more that occurs ``least`` times or more."""

    def over_texts(work: Callable, schema: str, *told) -> DataFrame:
        return docs.mapInArrow(lambda batches: work(_frequent_runs(batches, *sent.value), *told), schema)

    # Both lists of a level that come back have fewer than 2 * total / POINTERS rows.
    known = np.array([r.key for r in words.where(F.col("n") > POINTERS).select("key").collect()], np.int64)
    common = [np.sort(_run_hash(known.view(np.uint64)[None]))] if len(known) else []
    # Uncounted shares add up to half the limit over all texts at most, so no common run is missed.
    share = POINTERS / 2 / max(1, total)
    while common and len(common) < LONGEST - 1:
        longer = over_texts(_heavy_runs, "run long, n long", tuple(common), share)
        found = [r.run for r in longer.groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") > POINTERS / 2).collect()]
        if not found:
            break
        common.append(np.sort(np.array(found, np.int64).view(np.uint64)))
    dealt = over_texts(_dealt, "lead int, task long, n long, suffixes binary", common, total // POINTERS + 1)
    in_tasks = spread_groups(dealt, "lead", "task").groupBy("lead", "task")
    counted = in_tasks.applyInArrow(lambda table: _sorted_counts(table, least), "words array<long>, n long")
    if len(common) > 1:
        sums = over_texts(_common_runs, "words array<long>, n long", common)
        counted = counted.union(sums.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return stored(counted)


def collocations(docs: DataFrame, least: int = LEAST, covered: int = COVERED, listed: int | None = LISTED) -> DataFrame:
    """The phrases of two to four words that hold together best, for each language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A null text
    is empty, and a null language is ``und``.  A-Z count as lower case; phrases
    end at the signs ``.,;:!?`` and at line breaks.  Repeated rows count each time.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences, ``least``
    or more), ``l`` and ``r`` (those of its two parts), ``n`` (all words of the
    language) and ``score``, which is 2,000,000 a / (l + r) rounded down.  A phrase
    is cut where its score is least, as early as possible.  A phrase is left out if
    a longer one around it, itself listed or not, has ``covered`` percent of its
    occurrences or more.  Equal scores go by ``a``, then by the phrase's UTF-8 bytes.
    ``listed`` phrases stay for each language, or all if it is None.

    Words and runs are told apart by 64-bit hashes.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stored(docs.mapInArrow(_count_words, "hash long, lang long, n long").groupBy("hash", "lang").agg(F.sum("n").alias("n")))
    total = words.agg(F.sum("n")).first()[0] or 0
    number = F.row_number().over(Window.orderBy(F.desc("n"), "hash")).cast("long")  # over fewer than NUMBERED rows
    often = stored(words.where(F.col("n") > total / NUMBERED).select("hash", number.alias("number")))
    numbers = Numbers(often.orderBy("number").toPandas()["hash"].to_numpy(np.int64).view(np.uint64))
    sent = docs.sparkSession.sparkContext.broadcast((_sieve(words, least), numbers))
    words = stored(words.join(maybe_broadcast(often), "hash", "left").withColumn("key", F.coalesce("number", "hash")).drop("number"))
    phrases = _phrase_counts(docs, words, total, sent, least)
    frequent = words.where(F.col("n") >= least)
    counts = stored(
        phrases.select("words", "n", F.lit(None).cast("long").alias("lang"))
        .union(frequent.select(F.array("key"), "n", "lang"))
    )
    right = counts.select(F.col("words").alias("rest"), F.col("n").alias("r"))
    left = counts.select(F.col("words").alias("first"), F.col("n").alias("l"), "lang")
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("slice(words, 1, cut)")).withColumn("rest", F.expr("slice(words, cut + 1, size(words))"))
    score = F.expr("cast(2000000 * cast(a as decimal(19, 0)) as decimal(38, 0)) div cast(l + r as decimal(19, 0))")
    scored = (
        cuts.join(left, "first")
        .join(right, "rest")
        .withColumn("score", score)
        .groupBy("words", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"), F.max("lang").alias("lang"))
    )
    inside = phrases.where(F.size("words") > 2).select(
        "n", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size")
    )
    inside = inside.select("n", "words", "size", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("at"))
    around = inside.groupBy(F.expr("slice(words, at, size)").alias("words")).agg(F.max("n").alias("around"))
    kept = scored.join(around, "words", "left").where(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a")))
    best_first = (F.desc("score"), F.desc("a"))
    kept = kept.select("words", "a", "lang", "worst.l", "worst.r", "worst.score")
    if listed is not None:  # phrases that tie for the last place stay until they are spelt out
        kept = kept.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best_first))).where(F.col("place") <= listed)
    kept = stored(kept.select("words", "lang", "a", "l", "r", "score"))
    parts = stored(kept.select("words", F.posexplode("words").alias("at", "key")).join(frequent.select("key", "hash"), "key"))
    wanted = maybe_broadcast(parts.select("hash").distinct())
    names = docs.mapInArrow(lambda batches: _spelt_words(batches, sent.value[0]), "hash long, name string, word string")
    names = names.join(wanted, "hash").distinct()
    spelt = (
        parts.join(names, "hash")
        .groupBy("words", "name")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    )
    sizes = maybe_broadcast(words.groupBy("lang").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best_first, "phrase"))
    ranked = kept.join(spelt, "words").join(sizes, "lang").withColumn("rank", rank.cast("long"))
    ranked = ranked.select(F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
    return ranked if listed is None else ranked.where(F.col("rank") <= listed)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language in the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
