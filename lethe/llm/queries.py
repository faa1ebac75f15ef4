"""The text operators over whole tables: one Parquet dataset `<folder>/<table>.parquet` for each table.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm import approximate, bpe, language, lines, mixing, near_duplicates, quality, token_counts
from lethe.sources.workspace import checkpoint_root, new_folder


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def remainder(key: str, n: int) -> Column:
    """A document's fold among n, from its key alone."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer("word_bpe_49k.json")
    coded = table(spark, folder, "documents").select("doc_id", bpe.encode_and_decode(F.col("text"), path).alias("coded"))
    listed = F.array_join(F.col("coded.ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"), digest(listed).alias("ids_sha256"), digest(F.col("coded.text")).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents is held out from learning."""
    documents, held_out = table(spark, folder, "documents"), remainder("doc_id", 3) == 1
    net = language.learn(documents.where(~held_out), "text", "lang")
    found = documents.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), net).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality; a fifth of the documents is held out from learning."""
    documents, held_out = table(spark, folder, "documents"), remainder("doc_id", 5) == 0
    model = quality.learn(documents, table(spark, folder, "labels").where(~held_out), "doc_id", "text", "quality")
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that ten or more documents share."""
    checkpoint_root(spark)
    documents = table(spark, folder, "documents").select("doc_id", "text")
    kept = lines.without_shared_lines(documents, "text", "doc_id", min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, by way of a cache of its own."""
    columns = {"doc_id": F.col("doc_id"), "n_bytes": F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")}
    counted = token_counts.with_token_counts(table(spark, folder, "documents"), "text", tokenizer("byte_bpe_50k.json"), new_folder(spark, "token-counts"), columns)
    return counted.select("*", (F.col("n_tokens") > 512).alias("over_limit"))


def form(text: Column) -> Column:
    """A text's form, which stands in for a topic: table, list (many short lines), prose or none."""
    short_lines = F.char_length(text) < 60 * F.size(F.split(text, "\n"))
    return F.when(F.coalesce(text, F.lit("")) == "", "none").when(F.contains(text, F.lit(" | ")), "table").when(short_lines, "list").otherwise("prose")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to stay when half the corpus is drawn with sources, languages and forms evened out."""
    checkpoint_root(spark)
    documents = table(spark, folder, "documents")
    labels = {"source": F.col("source"), "lang": F.col("lang"), "form": form(F.col("text"))}
    rows = documents.select("doc_id", F.struct(*[c.alias(n) for n, c in labels.items()]).alias("labels"), bpe.count(F.col("text"), tokenizer("word_bpe_49k.json")).alias("n_tokens"))
    mixed = mixing.mix(rows, F.col("doc_id"), F.col("n_tokens"), {n: F.col(f"labels.{n}") for n in labels})
    return mixed.select("doc_id", "mix.*")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates."""
    checkpoint_root(spark)
    return near_duplicates.classes(table(spark, folder, "documents"), "doc_id", "text")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors, as far as found, for one vector in a hundred."""
    checkpoint_root(spark)
    vectors = table(spark, folder, "embeddings")
    return approximate.nearest(vectors.where("vec_id % 100 = 0"), vectors, "vec_id", "embedding", 10)
