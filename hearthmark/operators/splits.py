"""Deterministic holdout and fold assignment with exact split sizes.

Homes are ordered by a seeded hash of their id. Only the few sort keys at the split boundaries are
looked up; each home's side or fold is then derived by comparing against them, so the table is never
sorted or shuffled and the result does not depend on how it is partitioned.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmark.operators.cleaning import is_large_and_cheap
from hearthmark.operators.guards import require_no_violations, require_sound_homes
from hearthmark.runtime import DataError, run_concurrently
from hearthmark.schema import KEY

SEED = 12648430

_PREFIX_STEP = 3
_DIGEST_LENGTH = 32
_SHORTLIST = 20_000


@dataclass(frozen=True)
class Split:
    """Settings for the holdout split and cross-validation folds of sold homes."""

    seed: int = SEED
    holdout_share: float = 0.2
    remove_outliers: bool = True
    folds: int = 5
    fold_seed: int = SEED

    def __post_init__(self):
        if not 0 <= self.holdout_share < 1 or self.folds < 2:
            raise ValueError(
                "A split needs a holdout share below 1 and at least two folds."
            )


def with_side(homes: DataFrame, split: Split = Split()) -> DataFrame:
    """Add ``side``: 'holdout', 'development', or 'removed' for outliers outside the holdout."""
    holdout_fraction = Fraction(str(split.holdout_share))

    def get_holdout_boundary_ranks(count: int) -> list[int]:
        return (
            [math.ceil(count * holdout_fraction) - 1]
            if count * holdout_fraction
            else []
        )

    _, boundaries = run_concurrently(
        homes.sparkSession,
        [
            lambda: require_sound_homes(homes),
            lambda: _find_split_boundaries(
                homes, split.seed, get_holdout_boundary_ranks
            ),
        ],
    )
    in_holdout = _order(split.seed) <= boundaries[0] if boundaries else F.lit(False)
    side = F.when(in_holdout, "holdout")
    if split.remove_outliers:
        side = side.when(is_large_and_cheap(), "removed")
    return homes.withColumn("side", side.otherwise("development"))


def with_fold(homes: DataFrame, split: Split = Split()) -> DataFrame:
    """Add a 1-based ``fold``. Fold sizes differ by at most one, with the larger folds first."""

    def get_fold_boundary_ranks(count: int) -> list[int]:
        if count < split.folds:
            raise DataError(f"{count} homes cannot fill {split.folds} folds.")
        base_size, remainder = divmod(count, split.folds)
        fold_sizes = [base_size + (fold < remainder) for fold in range(split.folds - 1)]
        return [end - 1 for end in accumulate(fold_sizes)]

    boundaries = _find_split_boundaries(homes, split.fold_seed, get_fold_boundary_ranks)
    fold = sum(
        ((F.col("_order") > boundary).cast("int") for boundary in boundaries), F.lit(1)
    )
    keyed_df = homes.withColumn("_order", _order(split.fold_seed))
    return keyed_df.withColumn("fold", fold).drop("_order")


def filter_by_side(homes: DataFrame, side: str) -> DataFrame:
    return homes.filter(F.col("side") == side)


def assign_development_folds(homes: DataFrame, split: Split = Split()) -> DataFrame:
    """Return the development set with a ``fold`` assigned to each home."""
    return with_fold(
        filter_by_side(with_side(homes, split), "development").drop("side"), split
    )


def require_valid_assignment(
    homes: DataFrame, assigned: DataFrame, part: str, required_values=()
) -> None:
    """Raise unless each home has one ``part`` in ``assigned`` and all ``required_values`` occur."""
    per_home_df = (
        homes.select(KEY, F.lit(True).alias("given"))
        .unionByName(assigned.select(KEY, part), allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            F.count("given").alias("given"),
            F.count(part).alias("parts"),
            F.min(part).alias(part),
        )
    )
    violations = {
        f"homes without a {part}": F.count_if(F.col("parts") == 0),
        f"homes with more than one {part}": F.count_if(F.col("parts") > 1),
        "ids that are no input home": F.count_if(F.col("given") == 0),
    }
    for value in required_values:
        violations[f"empty {part} ({value})"] = (
            F.count_if(F.col(part) == value) == 0
        ).cast("int")
    require_no_violations(per_home_df, violations)


def _order(seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(KEY).cast("string")))
    return F.struct(digest.alias("digest"), F.col(KEY).cast("bigint").alias(KEY))


class _Search(NamedTuple):
    """Search state: the target is at ``rank`` among the ``size`` keys with digest ``prefix``."""

    prefix: str
    rank: int
    size: int

    def narrowed(self, prefix_counts: dict[str, int]) -> "_Search":
        rank = self.rank
        for prefix in sorted(
            child for child in prefix_counts if child.startswith(self.prefix)
        ):
            if rank < prefix_counts[prefix]:
                return _Search(prefix, rank, prefix_counts[prefix])
            rank -= prefix_counts[prefix]
        raise DataError("The homes changed while they were being split.")


def _find_split_boundaries(
    homes: DataFrame, seed: int, get_ranks: Callable[[int], Sequence[int]]
) -> list[Column]:
    """Return the sort keys at the 0-based ranks given by ``get_ranks(row_count)``.

    Each pass counts rows by a longer digest prefix, which narrows every search 4096-fold, until
    few enough candidates remain to collect to the driver.
    """
    keys_df = homes.select(_order(seed).alias("order")).select("order.*")

    def count_by_prefix(df: DataFrame, prefix_length: int) -> dict[str, int]:
        return dict(
            df.groupBy(F.substring("digest", 1, prefix_length)).count().collect()
        )

    prefix_length = _PREFIX_STEP
    prefix_counts = count_by_prefix(keys_df, prefix_length)
    row_count = sum(prefix_counts.values())
    searches = [_Search("", rank, row_count) for rank in get_ranks(row_count)]
    while True:
        searches = [search.narrowed(prefix_counts) for search in searches]
        keys_df = keys_df.filter(
            F.substring("digest", 1, prefix_length).isin([s.prefix for s in searches])
        )
        if all(search.size <= _SHORTLIST for search in searches):
            break
        if prefix_length >= _DIGEST_LENGTH:
            raise DataError("Found repeated ids.")
        prefix_length += _PREFIX_STEP
        prefix_counts = count_by_prefix(keys_df, prefix_length)

    candidate_keys = sorted(keys_df.collect())
    boundary_keys = [
        [key for key in candidate_keys if key.digest.startswith(s.prefix)][s.rank]
        for s in searches
    ]
    return [
        F.struct(F.lit(digest).alias("digest"), F.lit(key).cast("bigint").alias(KEY))
        for digest, key in boundary_keys
    ]
