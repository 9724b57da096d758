"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The four filter stages return the retained rows
unchanged and preserve the input schema; packing returns the segments of the packed sequences.

Null text is treated as empty. Empty texts get a typical quality score and are exact duplicates, so
one of them is packed, as an end token. Duplicate rows are reduced to one, rows with a null id are
dropped in the second stage, long texts are not truncated, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.llm.decontamination import drop_contaminated
from hearthmark.llm.exact_duplicates import drop_exact_duplicates
from hearthmark.llm.near_duplicates import drop_near_duplicates
from hearthmark.llm.quality import drop_low_quality
from hearthmark.llm.queries import quality_model, read_corpus_table, training_pieces
from hearthmark.runtime import checkpoint_dataframe
from hearthmark.sources.folders import RollingCheckpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.3 by a classifier trained on the labelled set in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (80% five-word shingle similarity); keep each cluster's lowest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences balanced by training cost."""
    return training_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with RollingCheckpoint(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint.save(stage(spark, docs, sf_dir))
        return checkpoint_dataframe(final_stage(spark, docs, sf_dir))
