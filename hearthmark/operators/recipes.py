"""Feature sets and stateless preprocessing steps for each model type."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmark.functions.columns import quoted
from hearthmark.operators.cleaning import (
    ABSENCE_RULE_BY_COLUMN,
    rank_sql,
    structural_fill_sql,
)
from hearthmark.operators.guards import require_columns
from hearthmark.operators.profiling import split_columns_by_type
from hearthmark.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    KEY,
    PRICE,
    SELECTED_FEATURES,
    SKEWED_FEATURES,
)

TARGET = "log_price"
UNKNOWN_LEVEL = "Unknown"


@dataclass(frozen=True)
class Recipe:
    """A feature set and its preprocessing options.

    Features not in ``categorical`` are numeric; those in ``ranked`` are ordinal-encoded.
    """

    features: tuple[str, ...]
    label_absences: bool = True
    log_skewed: bool = True
    number_fill: float | None = None
    fill_unknown_level: bool = False
    categorical: Collection[str] = CATEGORICAL_FEATURES
    ranked: Collection[str] = ()

    @property
    def numbers(self) -> list[str]:
        return [name for name in self.features if name not in self.categorical]

    @property
    def categories(self) -> list[str]:
        return [name for name in self.features if name in self.categorical]

    def of(self, homes: DataFrame, drop_cols: Collection[str] = ()) -> "Recipe":
        """Return a copy with features inferred from the schema of ``homes``, minus ``drop_cols``.

        Columns without a numeric data type are treated as categorical.
        """
        excluded_cols = {KEY, PRICE, "side", "fold", *drop_cols}
        features = tuple(name for name in homes.columns if name not in excluded_cols)
        return replace(
            self,
            features=features,
            categorical=tuple(split_columns_by_type(homes, features)[1]),
        )

    def sql(self, feature: str, column_sql: Callable[[str], str] = quoted) -> str:
        """Build the SQL for a preprocessed feature; ``column_sql`` maps raw column names to SQL."""
        expr = (
            structural_fill_sql(feature, column_sql)
            if self._labels(feature)
            else column_sql(feature)
        )
        if feature in self.categorical:
            return (
                f"coalesce({expr}, '{UNKNOWN_LEVEL}')"
                if self.fill_unknown_level
                else expr
            )
        if feature in self.ranked:
            expr = rank_sql(feature, expr)
        if self.log_skewed and feature in SKEWED_FEATURES:
            expr = (
                f"if({expr} < 0, raise_error('{feature} is negative'), log1p({expr}))"
            )
        if self.number_fill is not None:
            expr = f"coalesce({expr}, {self.number_fill}D)"
        return f"double({expr})"

    def inputs(self, feature: str) -> set[str]:
        """Return the raw columns that a preprocessed feature depends on."""
        return {
            feature,
            *(
                ABSENCE_RULE_BY_COLUMN[feature].witnesses
                if self._labels(feature)
                else ()
            ),
        }

    def kind(self, feature: str) -> str:
        if feature not in self.features:
            return "excluded"
        if feature in self.ranked:
            return "grade"
        return "category" if feature in self.categorical else "number"

    def require_inputs(self, homes: DataFrame) -> None:
        require_columns(homes, sorted(set().union(*map(self.inputs, self.features))))

    def columns_sql(self) -> list[str]:
        return [f"{self.sql(name)} AS {quoted(name)}" for name in self.features]

    def as_struct(self) -> Column:
        return F.expr(f"struct({', '.join(self.columns_sql())})")

    def training_frame(self, dev_df: DataFrame) -> DataFrame:
        """Select the id, fold, log price and preprocessed features."""
        self.require_inputs(dev_df)
        return dev_df.selectExpr(
            KEY, "fold", f"ln({PRICE}) AS {TARGET}", *self.columns_sql()
        )

    def _labels(self, feature: str) -> bool:
        return (
            self.label_absences
            and feature in CATEGORICAL_FEATURES
            and feature in ABSENCE_RULE_BY_COLUMN
        )


LINEAR_RECIPE = Recipe(SELECTED_FEATURES)
FOREST_RECIPE = Recipe(
    SELECTED_FEATURES, label_absences=False, number_fill=-1.0, fill_unknown_level=True
)
BOOSTING_RECIPE = Recipe(SELECTED_FEATURES, log_skewed=False, fill_unknown_level=True)
NETWORK_RECIPE = Recipe(FEATURES)
NEIGHBOURS_RECIPE = Recipe(
    (
        "overall_qual",
        "gr_liv_area",
        "garage_cars",
        "garage_area",
        "total_bsmt_sf",
        "year_built",
        "year_remod_add",
    )
)
