"""The corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import bpe, decontaminate, language, lines, mixing, neardup, phrases, repeats, shards, topk, warc
from hourglass.sources.sinks import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, edited or not, with the item and its distance."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    rows = language.identify(docs.select("doc_id", "held_out", "text"), docs.filter(~F.col("held_out")))
    return rows.drop("text")


def held_out() -> Column:
    """Whether a document is kept from training: a third of the ids, picked by their checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture that holds each source at its target weight."""
    return mixing.mix(table(spark, folder, "documents").select("doc_id", "source"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and which one of each group is kept."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and return their capture histories as read back."""
    archives = run_dir(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), archives)
    histories = warc.capture_histories(warc.read_captures(spark, archives))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return histories.select(*first, *[c for c in histories.columns if c not in first])


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats a document before it, and a digest of what is left."""
    return repeats.remove_repeats(table(spark, folder, "documents")).drop("kept")


def clean_page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every page without the lines that its site repeats."""
    return lines.drop_boilerplate(table(spark, folder, "pages"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts that keep equal texts together."""
    rows = shards.shard_equal_texts(table(spark, folder, "documents"), 8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), F.col("group_id").alias("text_group"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector."""
    return topk.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def tokenize_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids of every document, and of the bytes they decode to.

    ``tokenizers`` is the folder of the rank file, by default the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoded = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best-scored frequent phrases of each language."""
    return phrases.collocations(table(spark, folder, "documents"))
