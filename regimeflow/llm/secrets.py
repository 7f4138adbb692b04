"""Find credentials in texts, linking their parts.

Some patterns are telling by themselves: an assignment to a password or token,
an access key id, a long hexadecimal string.  Others occur in any text: a user
name, a 40-character key, the address of a service.  These weak parts are
reported only where a part that completes them lies in the same scope, a
stretch of text around them: a key beside a user name, access id or address, a
user name or an address beside a secret.

Parts get their place in the text from the lengths of what a split at the
pattern leaves, and scopes are joined by one sweep along each text: the last
end before a part and the first start behind it show whether any part of a
role is in reach, however many there are.  Parts that overlap don't complete
each other, so an address isn't reported for the digits that it holds itself.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.llm.scratch import stored
from regimeflow.session import maybe_broadcast

#: Characters between two parts that belong together, at most.
SCOPE = 300


class Part(NamedTuple):
    """A kind of credential part: its pattern, and how long its value must be."""

    kind: str
    role: str  # secret, identity or endpoint
    pattern: str
    value_group: int
    least: int
    needs: tuple[str, ...] = ()  # a weak part is reported beside one of these roles


PARTS = (
    Part("assign", "secret",
         r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Part("access", "identity", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs are matched whole, so a shorter run has no match that is long enough.
    Part("hex", "secret", r"[0-9a-f]{24,}+", 0, 24),
    Part("key", "secret",
         r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Z0-9+/]{0,39}[a-z])(?=[A-Za-z+/]{0,39}[0-9])"
         r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40, ("identity", "endpoint")),
    Part("user", "identity",
         r"""(?i)(?:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+_.-]+)""",
         1, 3, ("secret",)),
    Part("endpoint", "endpoint", r"""(?i)(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|amqp|mongodb)://[^\s"'<>]+""",
         0, 10, ("secret",)),
)
BASE = ("assign", "access", "hex")


def _matches(text: Column, part: Part) -> Column:
    """The matches in a text, leftmost first: characters since the last one, own length, length of the value."""
    pattern = F.lit(part.pattern)
    gaps_and_sizes = F.zip_with(
        F.split(text, part.pattern, -1),
        F.zip_with(
            F.regexp_extract_all(text, pattern, F.lit(0)),
            F.regexp_extract_all(text, pattern, F.lit(part.value_group)),
            lambda whole, value: F.struct(F.length(whole).alias("size"), F.length(value).alias("value")),
        ),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), m["size"].alias("size"), m["value"].alias("value")),
    )
    return F.when(text.rlike(part.pattern), gaps_and_sizes)


def secret_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The credential parts of each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: ``doc_id``, ``text_hash`` and ``spans``, an array of
    ``start``, ``rank`` (of the kind in ``PARTS``), ``kind``, ``end``, ``masked``
    (false for digits inside an address, such as a commit's in a link) and ``after``
    (where all masked spans before it end) in text order.  Places count code
    points from 0; the end is exclusive.  A null text is empty and has no spans.
    Repeated rows have the same spans.
    """
    text = F.coalesce("text", F.lit(""))
    seen = stored(
        docs.select("doc_id", F.xxhash64(text).alias("text_hash"), *(_matches(text, p).alias(p.kind) for p in PARTS))
    )
    texts = ["doc_id", "text_hash"]
    some = seen.where(reduce(Column.__or__, (F.col(p.kind).isNotNull() for p in PARTS))).dropDuplicates(texts)
    kinds = F.array(*(F.struct(F.lit(i).alias("rank"), F.col(p.kind).alias("found")) for i, p in enumerate(PARTS)))
    matches = some.select(*texts, F.explode(kinds).alias("k")).select(
        *texts, "k.rank", F.posexplode("k.found").alias("nth", "m")
    )
    in_turn = Window.partitionBy(*texts, "rank").orderBy("nth")
    end = F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(in_turn).cast("int")
    about = F.array(
        *(F.struct(F.lit(p.kind).alias("kind"), F.lit(p.role).alias("role"), F.lit(p.least).alias("least")) for p in PARTS)
    )
    parts = (
        matches.withColumn("end", end)
        .withColumn("about", about[F.col("rank")])
        .where(F.col("m.value") >= F.col("about.least"))
        .select(*texts, "rank", "about.kind", "about.role", (F.col("end") - F.col("m.size")).alias("start"), "end")
    )
    before = Window.partitionBy(*texts).orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    spans = _reported(parts, texts, scope)
    # Where the spans before a span end, for those that cut the text at the spans.
    spans = spans.withColumn("after", F.coalesce(F.max(F.when(F.col("masked"), F.col("end"))).over(before), F.lit(0)))
    found = spans.groupBy(*texts).agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end", "masked", "after"))).alias("spans")
    )
    found = found.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"), "spans")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
    none = F.array().cast(found.schema["spans"].dataType)
    return seen.join(found, same, "left").select(*texts, F.coalesce("spans", none).alias("spans"))


def _reported(parts: DataFrame, texts: list[str], scope: int) -> DataFrame:
    """The parts that are telling by themselves or have a part in their scope that completes them.

    Each part is swept as two points, its start and its end: parts that end before
    it are looked up from its start, and those that start behind it from its end.
    """
    ends = F.array(*(F.struct(F.col(c).alias("at"), F.lit(c == "start").alias("opens")) for c in ("start", "end")))
    points = parts.select("*", F.explode(ends).alias("point")).select("*", "point.*").drop("point")
    along = Window.partitionBy(*texts).orderBy("at")
    so_far = along.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = along.rangeBetween(Window.currentRow, Window.unboundedFollowing)

    def near(role: str) -> Column:
        last_end = F.max(F.when((F.col("role") == role) & ~F.col("opens"), F.col("at"))).over(so_far)
        next_start = F.min(F.when((F.col("role") == role) & F.col("opens"), F.col("at"))).over(from_here)
        return F.coalesce(F.when(F.col("opens"), last_end >= F.col("at") - scope).otherwise(next_start <= F.col("at") + scope), F.lit(False))

    told = reduce(
        Column.__or__,
        ((F.col("kind") == p.kind) & (reduce(Column.__or__, map(near, p.needs)) if p.needs else F.lit(True)) for p in PARTS),
    )
    address_end = F.max(F.when((F.col("kind") == "endpoint") & F.col("opens"), F.col("end"))).over(so_far)
    inside = F.col("opens") & (F.col("kind") == "hex") & F.coalesce(address_end >= F.col("end"), F.lit(False))
    seen = points.select(*parts.columns, told.alias("told"), inside.alias("inside"))
    told = seen.groupBy(*parts.columns).agg(F.bool_or("told").alias("told"), (~F.bool_or("inside")).alias("masked"))
    return told.where("told").drop("told")


def redact_secrets(docs: DataFrame, mark: str = "[secret]", scope: int = SCOPE) -> DataFrame:
    """The documents with each credential part replaced by a mark, and ``n_chars``, if there, set anew.

    ``docs`` has ``doc_id`` and ``text``; every row and column is kept, and texts
    without credentials, null ones included, stay as they are.  So do links that
    hold long digits, unless they stand beside a secret.  Equal rows stay equal, and
    an empty table gives one.
    """
    found = secret_spans(docs, scope).withColumn("spans", F.filter("spans", lambda s: s["masked"]))
    found = found.where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    found = maybe_broadcast(stored(found.select(F.col("doc_id").alias("of"), "text_hash", "spans")))
    rows, text = docs.select(F.struct("*").alias("doc")), F.col("doc.text")
    same = F.col("doc.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64(text) == F.col("text_hash"))
    # A span that starts inside an earlier one is covered by that one's mark, or lengthens it.
    whole = F.filter("spans", lambda s: s["start"] >= s["after"])
    kept = F.transform(whole, lambda s: F.substring(text, s["after"] + 1, s["start"] - s["after"]))
    rest = F.substring(text, F.array_max(F.col("spans.end")) + 1, F.length(text))
    masked = F.when(F.col("spans").isNull(), text).otherwise(F.array_join(F.concat(kept, F.array(rest)), mark))
    doc = F.col("doc").withField("text", masked)
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length(masked).cast(docs.schema["n_chars"].dataType))
    return rows.join(found, same, "left").select(doc.alias("doc")).select("doc.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credential parts of the whole ``documents`` table, as ``kind:start:end`` in text order."""
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(listed(F.filter("spans", lambda s: s["rank"] < len(BASE))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
