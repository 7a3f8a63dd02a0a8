"""Mixing sources to target weights with hash thresholds.

Every document has a hash, and a source's documents below a threshold are in
the mix.  The threshold comes from histograms: words are summed by source and
hash bucket, the running sum names the bucket in which the budget ends, and
only that bucket is split into finer ones.  No document is sorted, and a
larger budget always takes all that a smaller one takes.

All of it is plain DataFrame work; the texts are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.rows import written
from delaycast.operators.joins import lookup_join

# A source's hash space is cut into 2**BITS buckets, LEVELS times over.
BITS = 10
LEVELS = 5


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND((1 << BITS) - 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Target of each source: ``share`` of all words, split by weight.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    order of their code points, null last, weigh ``weights`` in turn.  No
    target exceeds ``repeats`` times its source's size; the others share what
    is left over by weight.  A source is at its limit if, of the sources
    ordered by limit over weight, those before it are and its own part of the
    rest reaches its limit too.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_turn) - 1) % len(weights) + 1
    weighed = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * repeats).cast("double").alias("limit"),
    )
    every = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(every) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = weighed.withColumn("level", rest / F.sum("weight").over(after))
    full = level.withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
    # The first source below its limit sets the level of all that follow.
    common = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(every)
    return full.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(common["level"] * F.col("weight")).alias("target"),
    )


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds a key that is never null for the source, and the document's hash."""
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    return docs.withColumns({"key": key, "hash": F.xxhash64("doc_id", "text")})


def mix_rules(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """One row per source: its size and target in words, and the rule that meets the target.

    Each document of a source is taken the same ``whole`` number of times, and
    those below the source's threshold once more.  The documents with the
    threshold's hash are taken if that brings the source nearer to its target.
    """
    sized = written(
        _keyed(docs.select("doc_id", "source", "text")).select("source", "key", "hash", word_count().alias("size")),
        "sized-documents",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    targets = source_targets(sizes, weights, share, repeats).withColumns({"key": key, "whole": whole})
    rules = written(targets, "mix-targets")

    # edge: the bucket in which the budget ends; left: what remains of the budget there.
    bounds = rules.select("key", (F.col("target") - F.col("whole") * F.col("source_size")).alias("left"))
    inside = sized.where("size > 0").select("key", "size", "hash")
    for level in range(LEVELS):
        buckets = inside.groupBy("key", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        reached = (
            buckets.withColumn("below", F.sum("words").over(running) - F.col("words"))
            .join(bounds, "key")
            .where("below <= left AND left < below + words")
        )
        left = (F.col("left") - F.col("below")).alias("left")
        edges = written(reached.select("key", F.col("bucket").alias(f"edge_{level}"), left, "words"), "mix-edges")
        rules = rules.join(edges.select("key", f"edge_{level}"), "key", "left")
        bounds = edges.select("key", "left")
        inside = lookup_join(inside, edges.select("key", f"edge_{level}"), "key", "inner")
        inside = inside.where(_bucket(level) == F.col(f"edge_{level}")).select("key", "size", "hash")
    nearer = edges.select("key", (F.col("left") * 2 >= F.col("words")).alias("edge_taken"))
    return written(rules.join(nearer, "key", "left").drop("source"), "mix-rules")


def _times() -> Column:
    """How often the rule of its source takes a document."""
    below = F.coalesce("edge_taken", F.lit(False))
    for level in reversed(range(LEVELS)):
        edge = F.col(f"edge_{level}")
        below = F.when(_bucket(level) < edge, True).when(_bucket(level) > edge, False).otherwise(below)
    return (F.col("whole") + below.cast("int")).cast("int")


def mix(docs: DataFrame, **settings) -> DataFrame:
    """One row per document with the number of times the mix takes it.

    Returns doc_id, source, size (words), source_size, target, times and taken
    (size * times).  Null texts have no words; a null source is a source of its
    own; rows repeated in full get the same decision; an empty table gives an
    empty result.  ``settings`` are those of ``mix_rules``.
    """
    sized = _keyed(docs.select("doc_id", "source", "text")).withColumn("size", word_count()).drop("text")
    ruled = lookup_join(sized, mix_rules(docs, **settings), "key").withColumn("times", _times())
    taken = (F.col("times") * F.col("size")).alias("taken")
    return ruled.select("doc_id", "source", "size", "source_size", "target", "times", taken)


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix with all their columns, each as many times as it is taken.

    Documents without words take nothing from a budget, and stay once.
    """
    named = _keyed(docs.select(F.struct("*").alias("doc"), "doc_id", "source", "text"))
    empty = word_count() == 0
    named = named.select("doc", "key", "hash", empty.alias("empty"))
    ruled = lookup_join(named, mix_rules(docs, **settings), "key")
    times = F.when(F.col("empty"), 1).otherwise(_times())
    return ruled.withColumn("times", times).where("times > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy")
    ).select("doc.*")
