"""Queries that run the corpus operators on the tables in a data directory with production settings.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.llm.capture_index import build_capture_index
from hearthmark.llm.decontamination import contamination_report
from hearthmark.llm.exact_duplicates import exact_duplicate_groups
from hearthmark.llm.near_duplicates import near_duplicate_groups
from hearthmark.llm.packing import pack_documents
from hearthmark.llm.quality import QualityModel, score_quality, train_quality_model
from hearthmark.llm.shingles import ShingleSimilarity
from hearthmark.llm.token_counts import count_tokens
from hearthmark.llm.token_files import read_token_files, write_token_files
from hearthmark.llm.tokenizing import TextEncoder
from hearthmark.llm.warc import write_archives
from hearthmark.runtime import make_temp_path, spread
from hearthmark.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 85%."""
    documents = read_corpus_table(spark, data_dir)
    return near_duplicate_groups(documents, resemblance=ShingleSimilarity(percent=85))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding 20% out of training to evaluate accuracy."""
    documents = spread(read_corpus_table(spark, data_dir), "doc_id")
    scored = score_quality(documents, quality_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(read_corpus_table(spark, data_dir), labels)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives and return each page's capture index entry."""
    path = output_dir or make_temp_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    return build_capture_index(spark, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_number",
        "position",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 4,096-token context window."""
    documents = spread(read_corpus_table(spark, data_dir), "doc_id")
    return count_tokens(documents, _tokenizer_path(tokenizer_dir, PIECE_MODEL))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files and return each one's offset, token count and checksum."""
    path = output_dir or make_temp_path(spark, "tokens")
    encoder = TextEncoder(_tokenizer_path(tokenizer_dir, WORD_TOKENIZER), end_id=2)
    write_token_files(read_corpus_table(spark, data_dir), path, encoder)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", _ids_checksum()
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each piece's location."""
    return training_pieces(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` and return the pieces with their token ids and token id checksums."""
    encoder = TextEncoder(_tokenizer_path(tokenizer_dir, WORD_TOKENIZER), end_id=1)
    return pack_documents(documents, encoder).select(
        "doc_id",
        "start",
        "length",
        _ids_checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "token_ids",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _ids_checksum() -> Column:
    return F.crc32("token_ids").alias("ids_crc32")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
