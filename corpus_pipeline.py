"""From raw documents to balanced shards of clean, deduplicated text in a set mixture.

``run`` applies the stages in order. Each result is written before the next stage reads
it, so a failed stage can be repeated from its input.

Null and empty texts have no language and go in the first stage. Of rows with equal id and
text, one stays; rows without an id are no copies of others and stay. Ties are decided by
id. An empty table gives an empty result. Columns that no stage reads may have any name; the
last stage replaces columns named ``shard`` and ``slot``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.decontaminate import drop_leaks
from hourglass.llm.language import UNKNOWN, has_letters, identify
from hourglass.llm.mixing import mix
from hourglass.llm.neardup import drop_near_duplicates
from hourglass.llm.shards import with_shards
from hourglass.sources.sinks import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# The place of a row in the mixture, from its stage to the one that deals out shards.
PLACE = "mixture_place"
READ = ("doc_id", "text", "lang", "source", PLACE)


def other_columns_aside(stage: Stage) -> Stage:
    """``stage`` under which columns that it doesn't read have other names, so that none clashes with its own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        aside = {f"carried_{i}": c for i, c in enumerate(docs.columns) if c not in READ}
        names = {c: name for name, c in aside.items()}
        done = stage(spark, docs.toDF(*[names.get(c, c) for c in docs.columns]), folder)
        given = set(done.columns) - set(aside)
        return done.select(*[F.col(c).alias(aside.get(c, c)) for c in done.columns if aside.get(c) not in given])

    return run_stage


@other_columns_aside
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told, with that language as ``lang``.

    Texts without any letters go. If no row is labelled, there is no language to learn, and
    all others stay as they are.
    """
    told = F.col("lang_pred") != UNKNOWN
    lang = F.when(told, F.col("lang_pred")).otherwise(F.col("lang")).alias("lang")
    return (identify(docs, docs).filter(told | has_letters(F.col("text")))
            .select(*[lang if c == "lang" else c for c in docs.columns]))


@other_columns_aside
def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


@other_columns_aside
def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


@other_columns_aside
def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their place in an order that holds every source at its target weight."""
    return mix(docs).drop("mix_block").withColumnRenamed("mix_position", PLACE)


@other_columns_aside
def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and slot; slots keep the order of the mixture."""
    return with_shards(docs, order=PLACE).drop(PLACE)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", without_benchmark),
    ("mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
