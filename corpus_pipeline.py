"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, folder), works on all that the stage before it
kept, and returns a table that `run` writes and reads again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.jaccard_join import join_similar
from rollcall.llm.language_id import UNKNOWN, predict_languages, train_on
from rollcall.llm.line_quality import clean_documents
from rollcall.llm.packing import pack_documents
from rollcall.llm.queries import read_table
from rollcall.session import apply_conf, shared_dir


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The rows as one column beside their text, so that an operator carries them along instead of an ID."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, and those whose language is less likely than not.

    The model learns from the documents' own labels; null texts and labels are
    never learned from. Without any label nothing can be told and nothing is kept.
    """
    apply_conf(spark)
    model = train_on(docs, F.lit(True), "text", "lang", "doc_id")
    judged = predict_languages(_whole_rows(docs), model, "row")
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select("row.*")


def keep_clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules; the others lose their failed lines."""
    apply_conf(spark)
    kept = clean_documents(_whole_rows(docs), "row").where("kept").select("row.*", "clean_text")
    cleaned = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast(docs.schema["n_chars"].dataType)}
    return kept.withColumns(cleaned).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest ID of each group of near copies; one without an ID only if none has one.

    Groups are linked by five-word shingles that are at least 80 % the same.
    Rows that repeat both ID and text are kept once; different texts with the same ID, or without one, stay apart.
    """
    apply_conf(spark)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("_key", key)
    groups = join_similar(keyed, "_key", words=5, percent=80)
    first = groups.where("_key = component_id").select("_key")
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the remaining documents in sequences of 2048 tokens."""
    apply_conf(spark)
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_clean_documents),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
