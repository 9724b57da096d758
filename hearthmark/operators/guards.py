"""Data quality checks that fail the job on invalid input. Each runs at most one aggregation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmark.functions.columns import is_positive
from hearthmark.runtime import DataError
from hearthmark.schema import KEY, PRICE, SKEWED_FEATURES


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise DataError(f"Required columns are absent: {', '.join(missing_cols)}.")


def require_no_violations(df: DataFrame, checks: Mapping[str, Column]) -> int:
    """Raise ``DataError`` if any aggregate in ``checks`` counts a violation; return the row count."""
    row_count, *counts = df.agg(F.count("*"), *checks.values()).first()
    violations = [
        f"{count} {description}" for description, count in zip(checks, counts) if count
    ]
    if violations:
        raise DataError(f"Found {', '.join(violations)}.")
    return row_count


def require_sound_homes(homes: DataFrame) -> int:
    """Fail on null or duplicate ids, negative areas and, for sold homes, non-positive prices."""
    checks = {"missing or repeated ids": F.count("*") - F.count_distinct(KEY)}
    if PRICE in homes.columns:
        checks["prices not above 0"] = F.count_if(~is_positive(PRICE))
    for name in SKEWED_FEATURES:
        if name in homes.columns:
            checks[f"negative values of {name}"] = F.count_if(F.col(name) < 0)
    return require_no_violations(homes, checks)


def require_positive_prices(homes: DataFrame) -> int:
    return require_no_violations(
        homes, {"prices not above 0": F.count_if(~is_positive(PRICE))}
    )


def with_assertion(value: Column, condition: Column, message: str) -> Column:
    """Return ``value``, raising at the first row that fails ``condition``. Needs no extra scan."""
    return F.when(condition, value).otherwise(F.raise_error(message))
