"""A compression-based text quality classifier that compares two zstandard dictionaries.

One dictionary is trained on text labelled good and one on text labelled bad. A text's margin is
the number of bytes the good dictionary saves over the bad one, per input byte. Isotonic regression
on cross-validated margins calibrates the margin into the probability that the text is good.

Texts are scored in full, in short chunks, so the dictionaries have as much effect at the end of a
long text as at its start. Margins of short texts are smoothed towards the median margin, which is
also the margin of a null or empty text. The threshold is inclusive. Other columns are ignored
regardless of name, and empty input produces an empty result.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmark.llm.documents import (
    select_id_and_text,
    text_or_empty,
    configure_arrow_batch_size,
)
from hearthmark.llm.skew import hash_sample
from hearthmark.sources.folders import ScratchSpace

CHUNK_BYTES = 512
DICTIONARY_BYTES = 65_536
QUALITY_THRESHOLD = 0.3

_COMPRESSION_LEVEL = 3
_FOLDS = 5
# Smoothing prior: every text is scored as if it had this many extra bytes at the median margin.
_PRIOR_BYTES = 64


@dataclass(frozen=True)
class Dictionaries:
    bad: bytes
    good: bytes

    @classmethod
    def train(cls, texts: Sequence[bytes], labels: Sequence[bool]) -> "Dictionaries":
        """Train one dictionary per class.

        Lines that occur in multiple texts are excluded, since boilerplate carries no quality signal.
        """
        label_by_text = dict(zip(texts, labels))
        doc_frequency = Counter(
            hash(line) for text in label_by_text for line in set(text.split(b"\n"))
        )
        samples = {False: [], True: []}
        for text, label in label_by_text.items():
            content = b"\n".join(
                line for line in text.split(b"\n") if doc_frequency[hash(line)] == 1
            )
            samples[label] += _split_into_chunks(content)
        return cls(_train_dictionary(samples[False]), _train_dictionary(samples[True]))

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's compressed size with the bad dictionary minus that with the good one."""
        compress_bad = _build_compressor(self.bad).compress
        compress_good = _build_compressor(self.good).compress
        return np.array(
            [
                sum(
                    len(compress_bad(chunk)) - len(compress_good(chunk))
                    for chunk in _split_into_chunks(text)
                )
                for text in texts
            ],
            np.float64,
        )


@dataclass(frozen=True)
class QualityModel:
    """Trained dictionaries and a calibration curve from ``margins`` to probabilities (``chances``)."""

    dictionaries: Dictionaries
    typical_margin: float
    margins: tuple[float, ...]
    chances: tuple[float, ...]

    @classmethod
    def fit(cls, texts: Sequence[bytes], labels: Sequence[bool]) -> "QualityModel":
        """Fit the model. With no texts every score is 0.5; with one class all scores are equal."""
        if not len(texts):
            return cls(Dictionaries(b"", b""), 0.0, (0.0,), (0.5,))
        texts = np.array(texts, object)
        labels = np.array(labels, bool)
        folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
        savings = np.zeros(len(texts))
        for fold in range(_FOLDS):
            held_out = folds == fold
            savings[held_out] = Dictionaries.train(
                texts[~held_out], labels[~held_out]
            ).savings(texts[held_out])
        median_margin = float(np.median(savings / np.maximum(_byte_lengths(texts), 1)))
        curve = fit_isotonic_curve(
            _smoothed_margins(savings, texts, median_margin), labels
        )
        return cls(Dictionaries.train(texts, labels), median_margin, *curve)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        margins = _smoothed_margins(
            self.dictionaries.savings(texts), texts, self.typical_margin
        )
        return np.interp(margins, self.margins, self.chances)

    def score(self, text: Column) -> Column:
        """Return a column with the probability, from 0 to 1, that the text is good."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.scores(texts.fill_null("").cast(pa.binary()).to_pylist())
            )

        # Marked nondeterministic to block predicate pushdown, which would evaluate the UDF twice.
        return quality.asNondeterministic()(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 8_000,
    sample_bytes: int = 32 * 2**20,
) -> QualityModel:
    """Train on the full text of documents labelled 1 (good) or 0 (bad) in ``labels``.

    Documents are sampled by id hash, up to ``sample_rows`` labelled ids and ``sample_bytes`` of
    text. Rows are deduplicated, and an id whose text alone exceeds the byte budget is skipped.
    Other label values are ignored, and an id with both labels is treated as bad.
    """
    valid_labels = (
        labels.select(
            labels[id_col].cast("long").alias("doc_id"),
            labels[label_col].alias("label"),
        )
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.min("label") == 1).alias("good"))
    )
    sampled_labels = hash_sample(valid_labels, sample_rows, "doc_id")
    sampled_docs = select_id_and_text(docs, id_col, text_col).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = scratch.save(sampled_docs.distinct())
        within_budget = texts.join(
            F.broadcast(_sample_ids_by_byte_budget(texts, sample_bytes)), "doc_id"
        )
        sample = sorted(
            within_budget.selectExpr("so_far", "binary(text) AS text", "good").collect()
        )
    return QualityModel.fit(
        [bytes(row.text) for row in sample], [row.good for row in sample]
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return doc_id, score and predicted (1 or 0) for every row, including duplicates and null ids."""
    configure_arrow_batch_size(docs.sparkSession)
    score = model.score(text_or_empty(docs, text_col))
    scored = docs.select(docs[id_col].alias("doc_id"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score(text_or_empty(docs, text_col)) >= threshold)


def fit_isotonic_curve(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Fit an isotonic regression by pooling adjacent violators, and return its breakpoints.

    Labels are first smoothed by Laplace's rule of succession, so no probability is exactly 0 or 1.
    """
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    steps = []
    for high, total, count in zip(
        unique_margins, np.bincount(inverse, targets), counts
    ):
        low = high
        while steps and steps[-1][2] * count >= total * steps[-1][3]:
            low, _, prev_total, prev_count = steps.pop()
            total, count = total + prev_total, count + prev_count
        steps.append((low, high, total, count))
    breakpoints = {
        float(margin): float(total / count)
        for *bounds, total, count in steps
        for margin in bounds
    }
    return tuple(breakpoints), tuple(breakpoints.values())


def _sample_ids_by_byte_budget(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Select ids in hash order up to ``max_bytes`` of text, with the running total in ``so_far``."""
    hash_order_window = Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    return (
        texts.groupBy("doc_id")
        .agg(F.sum(F.octet_length("text") + 1).alias("bytes"))
        .filter(F.col("bytes") <= max_bytes)
        .select("doc_id", F.sum("bytes").over(hash_order_window).alias("so_far"))
        .filter(F.col("so_far") <= max_bytes)
    )


def _byte_lengths(texts: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64)


def _smoothed_margins(
    savings: np.ndarray, texts: Sequence[bytes], prior_margin: float
) -> np.ndarray:
    return (savings + _PRIOR_BYTES * prior_margin) / (
        _byte_lengths(texts) + _PRIOR_BYTES
    )


def _split_into_chunks(text: bytes) -> list[bytes]:
    size = len(text)
    num_chunks = math.ceil(len(text) / CHUNK_BYTES)
    return [
        text[i * size // num_chunks : (i + 1) * size // num_chunks]
        for i in range(num_chunks)
    ]


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a dictionary, or return the concatenated samples if they already fit in one."""
    if sum(map(len, samples)) <= DICTIONARY_BYTES:
        return b"".join(samples)
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=200, d=6, level=_COMPRESSION_LEVEL
    )
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
