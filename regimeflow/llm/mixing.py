"""Mix text sources to target weights by hash thresholds.

Every document has a fixed place in [0, 1) of its source, a hash of its id and
text.  A source that is to give more than its own size is passed over whole as
often as it fits, and what remains of its budget is met by the documents whose
hash lies below a threshold.  The threshold is read off a histogram: words are
summed by source and hash cell, the cell in which the budget runs out is
found, and only that cell is cut finer.  No document is sorted or moved.  The
words still missing then are those of less than one document; the document
whose size comes nearest to them is taken too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.llm.scratch import stored

#: Hash bits by which each histogram is finer than the last, and their number.
#: Three times 12 bits tell 7e10 documents of one source apart.
CELL_BITS, LEVELS = 12, 3
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source gives more than so many times its size.
MOST_PASSES = 3

WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """The words that each source is to give: ``source, source_size, target``.

    ``sizes`` holds one row per ``source`` with its ``source_size``.  Sources in
    code-point order, null last, get the weights in turn and share the total
    size by weight.  None gets more than ``most`` times its size: what it can't
    give is shared by the others, again by weight.  In order of the size that a
    unit of weight stands for, the sources at their limit come first, so one
    pass of running sums finds them.  This works on one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    tight_first = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    before = tight_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("limit_per_weight", most * F.col("source_size") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything)
                    - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("share", F.col("left") / F.col("weight_left"))
    )
    # The first source below its limit fixes the share of a unit of weight for all behind it.
    below = F.when(F.col("share") <= F.col("limit_per_weight"), F.col("share"))
    free_share = F.first(below, ignorenulls=True).over(
        tight_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # least() skips a null, which stands for no source below its limit.
    target = F.least(F.col("weight") * free_share, (most * F.col("source_size")).cast("double"))
    return ranked.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (of its source), ``passes`` (how often the mix
    takes the document, 0 to ``most``) and ``taken`` (words taken).

    Each source gives whole documents, so it misses its target by half a
    document at most, and as a rule by a few words.  Rows with the same id and
    text enter together.  Null sources are one source; null texts have no words;
    a source without words gives nothing.  The result depends on the rows alone.
    """
    sized = _sized(docs)
    return _with_passes(sized, _budgets(sized, weights, most)).select(
        "doc_id", "size", "source_size", "target", "passes", (F.col("size") * F.col("passes")).alias("taken")
    )


def repeat_by_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """The documents, with all their columns, each as often as the mix takes it."""
    budgets = _budgets(_sized(docs), weights, most)
    placed = docs.select(F.struct("*").alias("doc"), "source", _place().alias("place"))
    taken = _with_passes(placed, budgets).where("passes > 0")
    return taken.select("doc", F.explode(F.expr("sequence(1, passes)")).alias("pass")).select("doc.*")


def _place() -> Column:
    """Where a document stands among those of its source: a hash of its id and text."""
    return F.xxhash64("doc_id", "text")


def _sized(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _place().alias("place")))


def _budgets(sized: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """One row per source (``of``): its size, target and whole passes, and what meets the rest of its budget."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.col("target") - F.col("whole") * F.col("source_size")
    targets = stored(targets.withColumn("whole", whole.cast("int")).withColumn("budget", budget))
    rest = _thresholds(sized, targets.select(F.col("source").alias("of"), "budget"))
    return stored(targets.join(rest, targets.source.eqNullSafe(rest.of), "left").drop("of").withColumnRenamed("source", "of"))


def _with_passes(placed: DataFrame, budgets: DataFrame) -> DataFrame:
    """Documents with ``source`` and ``place``, and how often the mix takes them."""
    extra = (_cell(LEVELS) < F.col("threshold")) | F.col("place").eqNullSafe(F.col("filler"))
    passes = F.col("whole") + F.coalesce(extra.cast("int"), F.lit(0))
    return placed.join(budgets, placed.source.eqNullSafe(budgets.of)).withColumn("passes", passes)


def _cell(level: int) -> Column:
    """The histogram cell of a document when hashes are told apart by ``level`` times ``CELL_BITS`` bits."""
    return F.shiftrightunsigned("place", 64 - level * CELL_BITS)


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(of, threshold, filler)``: a budget takes the last level's cells below the threshold, and the filler.

    The filler is the place of the document nearest in size to the words that the
    cells leave open.  Each level is stored: a row per source, which Spark then
    broadcasts by its size.
    """
    ahead = Window.partitionBy("of").orderBy("cell")
    open_ = budgets.withColumn("parent", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        inside = sized.source.eqNullSafe(F.col("of")) & (_cell(level - 1) == F.col("parent") if level > 1 else F.lit(True))
        cells = (
            sized.join(open_, inside)
            .groupBy("of", "budget", _cell(level).alias("cell"))
            .agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(ahead))
        )
        # The budget runs out in the first cell that the running sum takes past it.
        last = F.min_by(F.struct("cell", "words", "upto"), "cell")
        reached = cells.where("upto >= budget").groupBy("of", "budget").agg(last.alias("c"))
        rest = F.col("budget") - (F.col("c.upto") - F.col("c.words"))
        open_ = stored(reached.select("of", rest.alias("budget"), F.col("c.cell").alias("parent")))
    off = F.abs(F.col("size") - F.col("budget"))
    fillers = (
        sized.join(open_, sized.source.eqNullSafe(F.col("of")) & (_cell(LEVELS) >= F.col("parent")))
        .where(off < F.col("budget"))
        .groupBy(F.col("of").alias("source"))
        .agg(F.min(F.struct(off.alias("off"), "place")).alias("best"))
    )
    return stored(
        open_.join(fillers, open_.of.eqNullSafe(fillers.source), "left").select(
            "of", F.col("parent").alias("threshold"), F.col("best.place").alias("filler")
        )
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
