"""Token counts with a cache that outlives the run.

The cache is a folder of Parquet files with one row for each tokenizer and content that was ever counted, both as
digests. Contents are compared as the tokenizer sees them: null is the empty text, nothing else is changed, as white
space and case are tokens too. Only distinct contents that the cache lacks are encoded; their counts are appended. The
tokenizer's digest covers its whole file, so a new version never meets counts of an old one.

If two runs append at the same time, or a run stops and starts again, contents can be there twice, with equal counts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm import bpe

SCHEMA = "tokenizer string, content binary, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def content_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def cached(spark, cache: str, version: str) -> DataFrame:
    """The tokenizer's counts so far, one row a content."""
    spark.createDataFrame([], SCHEMA).write.mode("append").parquet(cache)
    own = spark.read.schema(SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return own.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))


def remember(texts: DataFrame, text: str, tokenizer: str, cache: str) -> None:
    """Counts the contents of column `text` that the cache lacks, and appends them."""
    version = tokenizer_version(tokenizer)
    rows = texts.select(content_digest(F.col(text)).alias("content"), F.coalesce(text, F.lit("")).alias("text"))
    missing = rows.join(cached(texts.sparkSession, cache, version).select("content"), "content", "left_anti").dropDuplicates(["content"])
    missing.select(F.lit(version).alias("tokenizer"), "content", bpe.count(F.col("text"), tokenizer).alias("n_tokens")).write.mode("append").parquet(cache)


def with_token_counts(documents: DataFrame, text: str, tokenizer: str, cache: str, columns: dict[str, Column]) -> DataFrame:
    """Each document's `columns`, by new name, and its `n_tokens`; a column of that name gives way.

    Texts themselves don't move for the last join unless `columns` asks for them.
    """
    remember(documents, text, tokenizer, cache)
    rows = documents.select(F.struct(*[c.alias(name) for name, c in columns.items() if name != "n_tokens"]).alias("row"), content_digest(F.col(text)).alias("content"))
    counts = cached(documents.sparkSession, cache, tokenizer_version(tokenizer))
    return rows.join(counts, "content", "left").select("row.*", "n_tokens")
