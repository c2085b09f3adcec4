"""Corpus queries over a data folder: each takes (spark, folder) and returns a DataFrame.

The folder holds the Parquet tables documents, pages and embeddings. Every query
runs over its whole table; the operators keep their own, more general functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.jaccard_join import join_similar
from rollcall.llm.language_id import predict_languages, train_on
from rollcall.llm.line_quality import clean_documents
from rollcall.llm.main_text import extract_main_text
from rollcall.llm.near_vectors import link_vectors
from rollcall.llm.nearest import nearest_neighbours
from rollcall.llm.packing import pack_documents
from rollcall.llm.ranked_search import rank_documents
from rollcall.llm.token_counts import count_tokens
from rollcall.llm.trie_codec import encode_texts
from rollcall.llm.url_rules import judge_urls
from rollcall.llm.web_archive import find_captures, read_captures, write_archive
from rollcall.session import apply_conf, shared_dir

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, with the session set up as the operators expect."""
    apply_conf(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = read_table(spark, folder, "pages")
    # The ID carries the URL along, so that nothing has to be joined.
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract_main_text(keyed, "page").select("page.*", "text", "n_chars")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token IDs and of the text decoded from them."""
    return encode_texts(read_table(spark, folder, "documents"), digests=True)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents, held out by ID, is never learned from."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_on(documents, ~held_out, "text", "lang", "doc_id")
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1024 tokens."""
    return count_tokens(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a new WARC archive, found again by its URL, and read back."""
    pages = read_table(spark, folder, "pages")
    archive = shared_dir(spark, "archive")
    write_archive(pages, archive)
    return read_captures(find_captures(spark, archive, pages), archive, with_payload=False)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 % the same."""
    return join_similar(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the rules above."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return clean_documents(read_table(spark, folder, "documents")).drop("clean_text")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.9."""
    return link_vectors(read_table(spark, folder, "embeddings"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
