"""Small synthetic corpora and helpers for tests."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hearthmark.runtime import create_small_df

# Column names that the operators themselves use, for testing name collisions.
CLASHING_COLUMN_NAMES = """
    score predicted kept keep_id group_size content salt winner suspect hash digest root node bucket
    segment slot term pool start length n_tokens path value part payload date""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  Two\x0bWORDS\r\n",
    "ÉCOLE école İstanbul ΟΔΟΣ straße \u212aelvin",
    "no\u00a0break\u2003em\x1cspace\x85next \x00nul",
    "e\u0301 \u0301 日本語のテキスト 😀👍🏽 \U0010fffd",
    "it's <s> </s> <unk> <0x41> <|endoftext|>a<|startoftext|> ▁▁ 12345 ...!?",
    " " * 37 + "a" * 300,
]

_SYLLABLES = "ba de ki lo mu na pe ri so tu ver and ing the".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 60) -> str:
    return " ".join(words(seed, num_words))


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    clashing_exprs = [
        f"map('own', '{name}') AS {name}"
        for name in CLASHING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr(*clashing_exprs, "*", "7 AS `a.b`")


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def ids_in(cell: bytes) -> list[int]:
    return np.frombuffer(cell, "<u4").tolist()


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
