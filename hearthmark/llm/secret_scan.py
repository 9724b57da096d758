"""Detect credentials in text using only DataFrame operations.

A broad regex extracts candidates: long runs of key-like characters, and values assigned to a name.
A random forest trained on labelled findings then uses the features in ``secret_features`` to
separate credentials from digests, placeholders and long words. Inference is a column expression.

Null and empty texts have no candidates, a null path is treated as empty, and texts are never
truncated. Duplicate rows are reported once, and rows without an id are reported under a null id. A
score equal to the threshold counts as a secret. Other columns are ignored regardless of their
names, and empty input produces an empty result.
"""

import json
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmark.functions.columns import select_once
from hearthmark.llm.documents import text_or_empty
from hearthmark.llm.secret_features import secret_features, extract_words
from hearthmark.llm.skew import hash_sample
from hearthmark.runtime import DataError
from hearthmark.sources.folders import ScratchSpace

CONTEXT_CHARS = 32

_FINDING_COLUMNS = ("value", "before", "after", "path")
_ASSIGNMENT_PATTERN = r"""[=:][ \t]{0,3}+["']?+"""
_CANDIDATE_PATTERN = (
    rf"""{_ASSIGNMENT_PATTERN}(?!//)[!-~&&[^"',;]]{{8,}}+"""
    r"|(?<![\w+/-])[\w+/-]{20,}+={0,2}"
)
_NODES_SCHEMA = "array<struct<feature: int, threshold: double, low: int, high: int, chance: double>>"


@dataclass(frozen=True)
class SecretModel:
    """A word dictionary and a random forest, as a flat node list where leaves self-reference."""

    dictionary: list[str]
    nodes: list[dict]
    roots: list[int]
    depth: int

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``: the probability that the value is a credential, averaged over trees."""
        nodes = F.from_json(F.lit(json.dumps(self.nodes)), _NODES_SCHEMA)

        def select_child(node: Column, _: Column) -> Column:
            is_left = F.col("_features")[node["feature"]] <= node["threshold"]
            return nodes[F.when(is_left, node["low"]).otherwise(node["high"])]

        def add_tree_score(acc: Column, root: Column) -> Column:
            steps = F.array_repeat(F.lit(0), self.depth)
            return acc + F.aggregate(steps, nodes[root], select_child)["chance"]

        score_sum = F.aggregate(F.lit(self.roots), F.lit(0.0), add_tree_score)
        features = F.array(*secret_features(self.dictionary).values()).alias(
            "_features"
        )
        features_df = findings.select("*", select_once(features))
        return features_df.withColumn("score", score_sum / len(self.roots)).drop(
            "_features"
        )


def find_candidates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return all candidates: doc_id, start (0-based character offset), value, before, after, path.

    Add a boolean ``is_secret`` label to use these rows as input to ``train_secret_model``.
    """
    path = text_or_empty(docs, path_col) if path_col else F.lit("")
    texts_df = docs.select(
        docs[id_col].alias("doc_id"),
        path.alias("path"),
        text_or_empty(docs, text_col).alias("text"),
    )
    matches = F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0).alias(
        "matches"
    )
    split_df = (
        texts_df.select("*", select_once(matches))
        .filter("size(matches) > 0")
        .withColumn("gaps", F.split("text", _CANDIDATE_PATTERN))
        .withColumn("next_gaps", F.expr("slice(gaps, 2, size(gaps))"))
    )
    matches_df = split_df.selectExpr(
        "doc_id",
        "path",
        "xxhash64(text) AS version",
        "posexplode_outer(arrays_zip(gaps, matches, next_gaps)) AS (place, own)",
    ).filter("own.matches IS NOT NULL")
    prefix = F.regexp_extract("own.matches", f"^(?:{_ASSIGNMENT_PATTERN})?", 0)
    cumulative_window = Window.partitionBy("doc_id", "path", "version").orderBy("place")
    return (
        matches_df.withColumns(
            {
                "value": F.substring(
                    "own.matches", F.length(prefix) + 1, F.length("own.matches")
                ),
                "before": F.right(F.concat("own.gaps", prefix), F.lit(CONTEXT_CHARS)),
                "after": F.left("own.next_gaps", F.lit(CONTEXT_CHARS)),
                "advance": F.length("own.gaps") + F.length("own.matches"),
            }
        )
        .drop("own")
        .repartition("doc_id", "path", "version")
        .distinct()
        .withColumn(
            "start", F.sum("advance").over(cumulative_window) - F.length("value")
        )
        .select("doc_id", "start", *_FINDING_COLUMNS)
    )


def train_secret_model(
    findings: DataFrame,
    sample_rows: int = 10_000,
    dictionary_size: int = 2_000,
    trees: int = 40,
    depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train on rows of value, before, after, path and is_secret; both classes must be present.

    The forest and its dictionary (the most frequent context words) are fitted on a hash-based
    sample of at most ``sample_rows`` rows. Null strings are treated as empty.
    """
    labelled_df = findings.filter("is_secret IS NOT NULL").select(
        *(text_or_empty(findings, name).alias(name) for name in _FINDING_COLUMNS),
        F.col("is_secret").cast("double").alias("label"),
    )
    with ScratchSpace(findings.sparkSession) as scratch:
        sample_df = scratch.save(
            hash_sample(labelled_df, sample_rows, *_FINDING_COLUMNS)
        )
        if sample_df.select("label").distinct().count() < 2:
            raise DataError(
                "Training needs findings that are secrets and findings that are not."
            )
        word_counts_df = (
            sample_df.select(
                F.explode(extract_words(F.concat_ws(" ", "before", "after"))).alias(
                    "word"
                )
            )
            .filter("length(word) BETWEEN 3 AND 20")
            .groupBy("word")
            .count()
            .orderBy(F.desc("count"), "word")
        )
        dictionary = [
            row.word for row in word_counts_df.limit(dictionary_size).collect()
        ]
        features = array_to_vector(F.array(*secret_features(dictionary).values()))
        train_df = scratch.save(sample_df.select(features.alias("features"), "label"))
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
        )
        nodes, roots = _extract_forest_nodes(
            findings.sparkSession, classifier.fit(train_df), scratch.new_path()
        )
    return SecretModel(dictionary, nodes, roots, depth)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify every candidate and return doc_id, start, length, score and is_secret.

    The matched values are omitted so that reports do not leak secrets.
    """
    return model.score(find_candidates(docs, id_col, text_col, path_col)).select(
        "doc_id",
        "start",
        F.length("value").cast("long").alias("length"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def _extract_forest_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel, path: str
) -> tuple[list[dict], list[int]]:
    """Save a fitted forest and read its nodes and root indices from the saved Parquet data."""
    forest.save(path)
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    rows.sort(key=lambda row: (row.treeID, row.id))
    node_indices = {(row.treeID, row.id): index for index, row in enumerate(rows)}
    nodes = [
        {
            "feature": max(row.split.featureIndex, 0),
            "threshold": next(iter(row.split.leftCategoriesOrThreshold), 0.0),
            "low": node_indices.get((row.treeID, row.leftChild), index),
            "high": node_indices.get((row.treeID, row.rightChild), index),
            "chance": row.impurityStats[1] / sum(row.impurityStats),
        }
        for index, row in enumerate(rows)
    ]
    return nodes, [
        index for (_, node_id), index in node_indices.items() if node_id == 0
    ]
