"""Mixing document sources to target word counts by entropy balancing.

Every source gets a target number of words.  Of all document rates that reach the
target, entropy balancing picks those closest to taking each document once.  They
have the form ``min(2, exp(tilt * size))`` with one tilt per source, which solves
the convex dual.  Newton steps find it, each an aggregation over a histogram of
document sizes.  The rates are then rounded into whole copies.

The histogram keeps the 11 highest bits of a size, so a source has at most some
ten thousand size classes, however many documents it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starforge.session import materialize
from starforge.tables import load

MAX_COPIES = 2
SOURCE_WEIGHTS = (3, 1, 2)
_NEWTON_STEPS = 12
_TILT_BOUND = 1000.0
# Documents of one class are ranked in slices of about this many rows.
_SLICE_ROWS = 100_000
_MIN_SLICES = 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the controls 9 to 13; null gives 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def size_class(size: Column) -> Column:
    """``size`` with all but its 11 highest bits cleared."""
    step = F.pow(F.lit(2.0), F.greatest(F.lit(0), F.floor(F.log2(F.greatest(size, F.lit(1)))) - 10))
    return (F.floor(size / step) * step).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Add ``target`` to ``sources (origin, source_size)``, which has one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  No target exceeds ``MAX_COPIES`` times its source's
    size; the excess goes to the others by weight.
    """
    # These windows see one row per source, never documents.
    in_order = Window.orderBy(F.col("origin.source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("origin.source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turns = F.array(*(F.lit(float(w)) for w in weights))
    return (
        sources.withColumn("weight", F.get(turns, (F.row_number().over(in_order) - 1) % len(weights)))
        .withColumn("limit", (F.col("source_size") * MAX_COPIES).cast("double"))
        .withColumn("total", F.sum("source_size").over(everywhere) * F.lit(float(share)))
        # Words per unit of weight if exactly the sources with an earlier limit are full.
        # It grows as long as they really are, so its maximum is the level all others get.
        .withColumn(
            "level", (F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(onwards)
        )
        .withColumn("target", F.least(F.col("limit"), F.max("level").over(everywhere) * F.col("weight")))
        .select("origin", "source_size", "target")
    )


def _rate(tilt: Column, relative_size: Column) -> Column:
    return F.least(F.lit(float(MAX_COPIES)), F.exp(tilt * relative_size))


def solve_tilts(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``tilt`` to ``targets``: the one at which its document rates reach the target.

    ``histogram (origin, class, docs, words)`` has one row per source and size class.
    A Newton step works on the logarithm of the words taken, which is nearly linear
    in the tilt.  It halves the bracket around the root instead where the copy limit
    would lead the step outside.
    """
    state = targets.selectExpr("*", "0D AS tilt", f"-{_TILT_BOUND}D AS low", f"{_TILT_BOUND}D AS high")
    taken, slope, tilt = F.col("taken"), F.col("slope"), F.col("tilt")
    for _ in range(_NEWTON_STEPS):
        relative = F.col("words") / F.col("docs") / F.col("mean_size")
        rate = _rate(tilt, relative)
        step = tilt - F.log(F.try_divide(taken, F.col("target"))) * F.try_divide(taken, slope)
        state = (
            histogram.join(state, "origin")
            .groupBy(*state.columns)
            .agg(
                F.sum(F.col("words") * rate).alias("taken"),
                F.sum(F.when(rate < MAX_COPIES, F.col("words") * rate * relative).otherwise(0.0)).alias("slope"),
            )
            .withColumn("high", F.when(taken > F.col("target"), tilt).otherwise(F.col("high")))
            .withColumn("low", F.when(taken > F.col("target"), F.col("low")).otherwise(tilt))
            .withColumn("step", step)
            .withColumn(
                "tilt",
                F.when(F.col("step").between(F.col("low"), F.col("high")), F.col("step")).otherwise(
                    (F.col("low") + F.col("high")) / 2
                ),
            )
            .select(*state.columns)
        )
    return state.drop("low", "high")


def class_copies(histogram: DataFrame, tilts: DataFrame) -> DataFrame:
    """``(origin, class, docs, copies)``: the rates rounded to whole copies per size class.

    Classes are rounded from large to small documents.  Each passes its rounding
    error on in words, so a source misses its target by about half its smallest
    document at most.
    """

    def round_class(state: Column, each: Column) -> Column:
        size = each["words"] / each["docs"]
        wanted = state["error"] + each["words"] * _rate(F.col("tilt"), size / F.col("mean_size"))
        copies = F.when(size == 0, each["docs"]).otherwise(
            F.least(each["docs"] * MAX_COPIES, F.greatest(F.lit(0), F.round(F.try_divide(wanted, size)))).cast("long")
        )
        return F.struct(
            (wanted - copies * size).alias("error"),
            F.concat(
                state["classes"],
                F.array(F.struct(each["class"].alias("class"), each["docs"].alias("docs"), copies.alias("copies"))),
            ).alias("classes"),
        )

    start = F.struct(
        F.lit(0.0).alias("error"), F.expr("CAST(array() AS array<struct<class: bigint, docs: bigint, copies: bigint>>)").alias("classes")
    )
    return (
        histogram.groupBy("origin")
        .agg(F.sort_array(F.collect_list(F.struct("class", "docs", "words")), asc=False).alias("classes"))
        .join(tilts, "origin")
        .select("origin", "source_size", "target", F.inline(F.aggregate("classes", start, round_class)["classes"]))
    )


def mix(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = 1.5) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken (all in words).

    ``taken`` is the size times the copies of the document in the mix, 0 to 2.  Which
    documents of a size class get the extra copy follows from a hash of ``doc_id``,
    so reruns agree.  Null text has size 0, null sources form one source, and an
    empty table gives an empty result.  Columns other than ``doc_id``, ``text`` and
    ``source`` are ignored.
    """
    # The source is wrapped in a struct, because structs that hold a null are equal in joins.
    sizes = materialize(
        docs.select("doc_id", F.struct("source").alias("origin"), word_count(F.col("text")).alias("size")), "sizes"
    )
    slices = max(_MIN_SLICES, sizes.count() // _SLICE_ROWS)
    sizes = sizes.withColumn("class", size_class(F.col("size"))).withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices))
    )
    counts = materialize(
        sizes.groupBy("origin", "class", "slice").agg(F.count("*").alias("docs"), F.sum("size").alias("words")), "size-counts"
    )
    histogram = counts.groupBy("origin", "class").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))
    sources = histogram.groupBy("origin").agg(
        F.sum("words").alias("source_size"), (F.greatest(F.sum("words"), F.lit(1)) / F.sum("docs")).alias("mean_size")
    )
    targets = source_targets(sources.select("origin", "source_size"), weights, share).join(
        sources.select("origin", "mean_size"), "origin"
    )
    copies = class_copies(histogram, materialize(solve_tilts(histogram, targets), "tilts"))
    # A document's rank in its class is its rank in its slice after the sizes of the slices before.
    before = Window.partitionBy("origin", "class").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("docs").over(before), F.lit(0))).select(
        "origin", "class", "slice", "offset"
    )
    plan = materialize(offsets.join(copies, ["origin", "class"]), "copies")
    in_slice = Window.partitionBy("origin", "class", "slice").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    extra = (F.col("offset") + F.col("rank") <= F.col("copies") % F.col("docs")).cast("long")
    return (
        sizes.withColumn("rank", F.row_number().over(in_slice))
        .join(plan, ["origin", "class", "slice"])
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * (F.floor(F.col("copies") / F.col("docs")) + extra)).alias("taken"),
            (F.floor(F.col("copies") / F.col("docs")) + extra).alias("copies"),
        )
    )


def repeat_by_mix(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = 1.5) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it.

    Rows that share a ``doc_id`` each appear as often as the first of them, and rows
    without one appear once.
    """
    copies = mix(docs, weights, share).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = docs.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id") == F.col("doc_id"), "left")
    times = F.coalesce("copies", F.lit(1)).cast("int")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def mix_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by source at one and a half times their words."""
    return mix(load(spark, root, "documents"))
