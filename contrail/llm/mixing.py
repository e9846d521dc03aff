"""Mixing sources to target weights by systematic sampling.

Every document of a source gets the same expected number of copies: the words its
source should contribute over the words it has. Along the documents of a source these
expectations add up; one random offset shifts the sums, and a document is taken once for
each whole number its stretch crosses. So copies differ by one at most.

Documents are walked in order of size, or in steps of a fixed stride through that order.
Of several draws of stride and offset, each source uses the one whose words come nearest
to its target, which matters where few documents hold most of a source's words.

The running sum is the document's position times its expectation. Positions come from
a sort over all partitions, so a source may hold any share of the rows.

Everything runs in Spark's built-in functions.

Rules for odd input: a null text has no words; documents without a source form one, the
last; repeated rows are documents of their own; sources without words take nothing; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import WHITE_SPACE, keyed, numbered, stored

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: The most copies of a document.
MOST_COPIES = 3
#: Strides through the order of size. A prime visits every document once, unless it
#: divides their number.
STRIDES = (1, 7, 11, 13, 17, 19, 23, 29)
#: Random offsets drawn for each stride.
OFFSETS = 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words wanted of each source: all words shared by weight, no source above
    ``MOST_COPIES`` times its own, the excess shared again among the others.

    That is the least of a source's ceiling and its weight times one common level. In
    order of ceiling per weight, the sources below the level come first; the level is
    what they leave, over the weights of the rest. Input and output have one row per
    source, so they are small whatever the number of documents."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.select("source", "source_size", "n_docs", order.alias("place")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    )
    most = MOST_COPIES * F.col("source_size")
    by_ceiling = Window.orderBy(most / F.col("weight"), "place")
    before = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ceiling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(rest)
    levels = weighed.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= most, F.struct(most / F.col("weight"), "place", "level"))).over(everything)["level"]
    )
    return levels.select(
        "source", "source_size", "n_docs",
        F.least(most.cast("double"), F.col("weight") * F.col("level")).alias("target"),
    )


def _copies(stride: Column | int, offset: Column) -> Column:
    """Whole numbers crossed between the sums of expectations before and after a document."""
    place = (F.col("position") * stride) % F.col("n_docs")
    before, after = place * F.col("expected"), (place + 1) * F.col("expected")
    return F.least(F.lit(MOST_COPIES), F.floor(after + offset) - F.floor(before + offset))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """One row per document: its ``size`` in words, its source's ``source_size`` and
    ``target``, the ``copies`` the mix takes of it and the words ``taken`` with them.
    The same table and seed give the same mix."""
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "[ \t-\r]+", -1)))
    sized = docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))
    placed = stored(numbered(stored(sized), "source", ["size", "doc_id"], "position"))
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes, weights).withColumn(
        "expected", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )
    expected = placed.join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).drop("of")

    draws = [
        (stride, F.pmod(F.xxhash64("source", F.lit(seed), F.lit(k)), F.lit(1_000_003)) / 1_000_003)
        for k, stride in enumerate(STRIDES * OFFSETS)
    ]
    words = expected.groupBy("source", "target", "n_docs").agg(
        *[F.sum(F.col("size") * _copies(*draw)).alias(f"words_{k}") for k, draw in enumerate(draws)]
    )
    missed = [
        F.struct(
            F.when((F.col("n_docs") % stride != 0) | F.lit(stride == 1), F.abs(F.col(f"words_{k}") - F.col("target")))
            .otherwise(float("inf")).alias("distance"),
            F.lit(stride).alias("stride"), offset.alias("offset"),
        )
        for k, (stride, offset) in enumerate(draws)
    ]
    best = words.select(F.col("source").alias("drawn_for"), F.array_min(F.array(*missed)).alias("best"))
    return (
        expected.join(best, F.col("source").eqNullSafe(F.col("drawn_for")))
        .withColumn("copies", _copies(F.col("best.stride"), F.col("best.offset")))
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns.
    Ids may be missing or shared; rows that agree in all columns come as often as the mix
    takes them together."""
    rows = keyed(docs)
    drawn = mixed(rows.select(F.col("row").alias("doc_id"), "values.text", "values.source"), weights, seed)
    taken = drawn.where("copies > 0").groupBy(F.col("doc_id").alias("taken")).agg(
        F.sequence(F.lit(1), F.sum("copies").cast("int")).alias("copies")
    )
    return (
        rows.join(taken, F.col("row") == F.col("taken"))
        .dropDuplicates(["row"])
        .select("values", F.explode("copies"))
        .select("values.*")
    )
