"""From raw documents to token ids: the stages that turn a crawl into training data.

Every stage reads what the one before it wrote. Run all with run(spark, folder), where `folder` holds the table
`documents.parquet`; intermediate tables go to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm import bpe, language, lines, mixing, near_duplicates
from lethe.llm.queries import form, table, tokenizer
from lethe.sources.workspace import checkpoint_root, new_folder


#: Rows that go to a Python worker at once. Documents are long, and several workers share an executor's memory.
ROWS = 200
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare(spark: SparkSession) -> None:
    """Names the checkpoint folder and keeps batches for Python workers small."""
    checkpoint_root(spark)
    spark.conf.set(BATCH, ROWS)


def packed(documents: DataFrame, *apart: str) -> DataFrame:
    """The columns `apart`, and a struct `document` of all others, so that none clashes with what a stage adds."""
    return documents.select(*apart, F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in apart]).alias("document"))


def unpacked(documents: DataFrame, rows: DataFrame, **changed: Column) -> DataFrame:
    """The columns that `documents` had before it was packed, of the rows that are left."""
    apart = {**{c: F.col(c) for c in rows.columns if c != "document"}, **changed}
    return rows.select(*[(apart[c] if c in apart and c in documents.columns else F.col(f"document.`{c}`")).alias(c) for c in documents.columns])


def identify_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Sets `lang` to the language found in the text; documents without letters go."""
    prepare(spark)
    net = language.learn(documents, "text", "lang")
    return documents.where(language.has_letters(F.col("text"))).withColumn("lang", language.identify(F.col("text"), net)["lang"])


def drop_shared_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps lines that ten or more documents share in the first of them only; documents left without text go."""
    prepare(spark)
    kept = lines.without_shared_lines(packed(documents, "doc_id", "text"), "text", "doc_id", min_documents=10, keep_first=True)
    left = kept.where(F.trim("text") != "").select("doc_id", "text", "document")
    return unpacked(documents, left, n_chars=F.char_length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    prepare(spark)
    return near_duplicates.one_of_each(documents, "doc_id", "text")


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Draws about half the corpus, with sources, languages and forms evened out."""
    prepare(spark)
    labels = {"source": F.col("document.source"), "lang": F.col("document.lang"), "form": form(F.col("text"))}
    mixed = mixing.mix(packed(documents, "doc_id", "text"), F.col("doc_id"), bpe.count(F.col("text"), tokenizer("word_bpe_49k.json")), labels)
    return unpacked(documents, mixed.where("mix.kept").select("doc_id", "text", "document"))


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Adds every text's token ids."""
    prepare(spark)
    return documents.withColumn("ids", bpe.encode(F.col("text"), tokenizer("word_bpe_49k.json")))


STAGES = [
    ("language", identify_language),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's table, after writing and reading again every stage's result."""
    documents, before = table(spark, folder, "documents"), spark.conf.get(BATCH)
    try:
        for name, stage in STAGES:
            path = new_folder(spark, name.replace(" ", "-"))
            stage(spark, documents, folder).write.parquet(path)
            documents = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH, before)
    return documents
