"""From raw documents to a training mix: five stages, each of which works on what the one before it kept.

``run`` writes every stage's result as Parquet in the cluster's shared folder and reads it again, so a lost executor or a
failed stage never costs more than that stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.membership import mark_possible
from txwatch.llm.decontamination import decontaminate
from txwatch.llm.language_id import HAS_LETTER, UNKNOWN, identify_languages, learn_languages
from txwatch.llm.line_dedup import drop_repeated_lines
from txwatch.llm.mixing import mix_sources
from txwatch.llm.ngram_join import near_duplicates
from txwatch.session import checkpoint_dir, materialize


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no name can clash with an operator's."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the packed table's text and its length."""
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return packed.select(*[own.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are null or hold no letter, and nothing else.

    All other texts have a language. If no text is labelled, there is none to learn, and they are kept without one.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(HAS_LETTER))
    found = identify_languages(_packed(docs), model)
    return _unpacked(found.where(F.col("lang_pred") != UNKNOWN), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes later copies of passages of three lines or more; documents of which nothing is left go."""
    found = drop_repeated_lines(_packed(docs))
    return _unpacked(found.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates.

    Documents are told apart by their rows, which ``docs``, a written table, gives in the same order each time. So neither repeated nor missing ids matter.
    Only documents that may have to go are shuffled.
    """
    row = F.monotonically_increasing_id()
    later = materialize(near_duplicates(docs.select(row.alias("doc_id"), "text")).where("doc_id <> component_id").select(F.col("doc_id").alias("row")))
    packed = docs.select(row.alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    marked = mark_possible(packed, later, "row")
    kept = marked.where("possible").join(later, "row", "left_anti")
    return marked.where("not possible").unionByName(kept).select("document.*")


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts; documents that consist of nothing else go."""
    found = decontaminate(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _unpacked(found.where((F.col("n_hit") < F.col("n_words")) | ~F.col("contaminated")), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that all sources weigh the same, in random order."""
    return mix_sources(docs)


STAGES = [
    ("language identification", identify),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``sf_dir`` and returns the last one's result."""
    shared = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
