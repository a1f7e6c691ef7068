"""Mixing of sources to target weights by Poisson replication.

Each document is repeated a random number of times. The number follows a Poisson distribution whose
mean is the repetition rate its source needs to reach its target weight, and is found by inverting
the distribution at a value hashed from the document, so every run and every retried task draws the
same copies. The copies are then dealt over all partitions in a random order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.session import materialize

BROADCAST_SOURCES = 100_000  # rates of more sources are joined by shuffling
_PART_MEAN = 500.0  # exp(-mean) stays far from zero; larger means are sums of such parts


def _uniform(*columns: Column) -> Column:
    """A number between 0 and 1, both excluded, hashed from the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") + 0.5) / F.lit(float(1 << 53))


def _poisson(mean: Column, *seed: Column) -> Column:
    """Poisson numbers with the given means: the smallest k whose cumulative probability passes a hashed value."""

    def one(part: Column) -> Column:
        each = mean / F.ceil(mean / _PART_MEAN)
        chance = F.exp(-each)
        start = F.struct(chance.alias("term"), (_uniform(*seed, part) - chance).alias("left"), F.lit(0).cast("long").alias("k"))

        def step(state: Column, i: Column) -> Column:
            term = state["term"] * each / i
            nearer = F.struct(term.alias("term"), (state["left"] - term).alias("left"), i.alias("k"))
            return F.when(state["left"] > 0, nearer).otherwise(state)

        most = F.ceil(each + 12 * F.sqrt(each) + 30).cast("long")  # beyond it less than 1e-16 is left
        return F.aggregate(F.sequence(F.lit(1).cast("long"), most), start, step, lambda state: state["k"])

    parts = F.sequence(F.lit(1).cast("long"), F.greatest(F.ceil(mean / _PART_MEAN), F.lit(1)).cast("long"))
    return F.when(mean > 0, F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total + one(part))).otherwise(F.lit(0).cast("long"))


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float] | None = None, size: float = 1.0, seed: int = 0) -> DataFrame:
    """``documents`` repeated so that each source's expected share of all characters meets its weight.

    ``weights`` maps ``source`` to a weight of any scale; sources it leaves out are dropped. Without
    it, all sources weigh the same. ``size`` is the expected total length of the result relative to
    that of the input. Adds ``copy``, numbered from 1 for each document; an input column of that name
    is replaced. A null ``source`` is a source of its own. Null and empty texts have no length and
    are drawn at their source's rate; a source without any text keeps a rate of 1. The draw depends on ``doc_id`` and
    ``text``, so documents without an id are drawn each on their own, and repeated rows alike. The order of the rows is random, the same on every run.
    """
    spark = documents.sparkSession
    documents = documents.drop("copy")
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("chars"))
    if weights is not None:
        asked = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        sizes = materialize(sizes.join(asked, sizes["source"].eqNullSafe(asked["name"]), "left"))
    else:
        sizes = materialize(sizes.withColumn("weight", F.lit(1.0)))
    totals = sizes.agg(F.count(F.lit(1)), F.sum("chars"), F.sum(F.when(F.col("chars") > 0, F.col("weight")))).first()
    share = F.col("weight") / F.lit(float(totals[2] or 1))
    rate = F.when(F.col("chars") > 0, size * share * F.lit(float(totals[1] or 0)) / F.col("chars")).otherwise(1.0)
    rates = sizes.where("weight is not null").select(F.col("source").alias("rate_source"), rate.alias("rate"))
    if totals[0] <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    copies = _poisson(F.col("rate"), F.col("doc_id"), F.col("text"), F.lit(seed))
    drawn = documents.join(rates, documents["source"].eqNullSafe(rates["rate_source"])).withColumn("copies", copies).where("copies > 0")
    repeated = drawn.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    order = F.xxhash64("doc_id", "text", "copy", F.lit(seed), F.lit("order"))
    return repeated.withColumn("random", order).repartition("random").sortWithinPartitions("random").select(*documents.columns, "copy")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table, mixed so that all its sources weigh the same."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
