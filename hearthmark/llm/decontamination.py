"""Find and remove documents that contain benchmark passages, using a positional index.

A word in a document is a hit if it falls within a match of any benchmark item. Null and empty texts
have no words, in both the corpus and the benchmark, and long texts are not truncated. Duplicate
documents are each reported, while duplicate items count once. Documents with a null id are dropped;
an item with a null id still produces hits but is not listed. Other columns are ignored regardless
of name. An empty benchmark produces no hits, and an empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmark.llm.documents import exclude_ids
from hearthmark.llm.positional_index import PositionalIndex
from hearthmark.runtime import checkpoint_dataframe
from hearthmark.sources.folders import ScratchSpace

# Counts the words in the union of the sorted match spans, so that overlaps are counted once.
_COVERED_WORDS_SQL = """aggregate(
    stretches,
    named_struct('words', 0L, 'reached', 0L),
    (so_far, next) -> named_struct(
        'words', so_far.words
            + greatest(next.end_word - greatest(next.first_word, so_far.reached), 0),
        'reached', greatest(next.end_word, so_far.reached)),
    so_far -> so_far.words)"""


def contamination_report(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Build a temporary index of ``docs_df`` and summarise its matches with ``benchmark_df``.

    The benchmark has columns (item_id, text). See ``summarise_matches`` for the output columns.
    """
    with ScratchSpace(docs_df.sparkSession) as scratch:
        index = PositionalIndex.build(docs_df, scratch.new_path(), id_col, text_col)
        matches_df = index.search(benchmark_df, window=window, slop=slop)
        return checkpoint_dataframe(summarise_matches(index, matches_df))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, whose id has no benchmark match."""
    report_df = contamination_report(
        docs_df, benchmark_df, id_col, text_col, window, slop
    )
    return exclude_ids(docs_df, id_col, report_df.filter("contaminated"))


def summarise_matches(index: PositionalIndex, matches_df: DataFrame) -> DataFrame:
    """Return doc_id, n_words, n_hit, item_ids (sorted) and contaminated per indexed document."""
    hits_df = matches_df.groupBy("segment", "slot").agg(
        F.sort_array(F.collect_set(F.struct("first_word", "end_word"))).alias(
            "stretches"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        index.documents()
        .join(hits_df, ["segment", "slot"], "left")
        .selectExpr(
            "doc_id",
            "n_words",
            f"coalesce({_COVERED_WORDS_SQL}, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "stretches IS NOT NULL AS contaminated",
        )
    )
