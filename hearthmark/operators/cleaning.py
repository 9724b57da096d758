"""Stateless cleaning rules for structural nulls, ordinal grades and outliers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmark.functions.columns import literal_sql, quoted
from hearthmark.schema import KEY, PRICE


class AbsenceRule(NamedTuple):
    """Rule that marks an amenity absent if all ``witnesses`` columns are 0, or none are listed."""

    label: str
    witnesses: tuple[str, ...]
    categories: tuple[str, ...]
    numbers: tuple[str, ...] = ()

    def condition_sql(self, column_sql: Callable[[str], str] = quoted) -> str:
        return (
            " AND ".join(f"{column_sql(name)} <=> 0" for name in self.witnesses)
            or "true"
        )


# Per amenity: the fill label, the numeric columns that indicate absence, and its feature columns.
ABSENCE_RULES = (
    AbsenceRule("NoPool", ("pool_area",), ("pool_qc",)),
    AbsenceRule("NoFireplace", ("fireplaces",), ("fireplace_qu",)),
    AbsenceRule(
        "NoGarage",
        ("garage_cars", "garage_area"),
        ("garage_type", "garage_finish", "garage_qual", "garage_cond"),
        ("garage_yr_blt",),
    ),
    AbsenceRule(
        "NoBasement",
        ("total_bsmt_sf",),
        ("bsmt_qual", "bsmt_cond", "bsmt_exposure", "bsmt_fin_type1", "bsmt_fin_type2"),
    ),
    AbsenceRule("NoAlley", (), ("alley",)),
    AbsenceRule("NoFence", (), ("fence",)),
    AbsenceRule("NoMiscFeature", (), ("misc_feature",)),
)
ABSENCE_RULE_BY_COLUMN = {
    name: rule for rule in ABSENCE_RULES for name in (*rule.categories, *rule.numbers)
}

# Ordinal encodings from worst to best; 0 means the amenity is absent.
GRADES = {"Po": 1, "Fa": 2, "TA": 3, "Gd": 4, "Ex": 5}
RANKS = {
    "exter_qual": GRADES,
    "kitchen_qual": GRADES,
    "bsmt_qual": {"NoBasement": 0, **GRADES},
    "garage_finish": {"NoGarage": 0, "Unf": 1, "RFn": 2, "Fin": 3},
}

LARGE_LIVING_AREA = 4000
LOW_PRICE_THRESHOLD = 300_000

_MAX_BROADCAST_IDS = 1_000_000


def structural_fill_sql(
    category: str, column_sql: Callable[[str], str] = quoted
) -> str:
    """Return SQL that fills a category's structural nulls; ``column_sql`` maps inputs to SQL."""
    rule = ABSENCE_RULE_BY_COLUMN.get(category)
    if rule is None:
        return column_sql(category)
    return f"coalesce({column_sql(category)}, if({rule.condition_sql(column_sql)}, '{rule.label}', NULL))"


def fill_structural(homes: DataFrame) -> DataFrame:
    """Fill nulls that indicate an absent amenity with its label; unknown values stay null."""
    return homes.withColumns(
        {
            name: F.expr(structural_fill_sql(name))
            for rule in ABSENCE_RULES
            for name in rule.categories
        }
    )


def rank_sql(category: str, level_sql: str) -> str:
    """Return SQL for the ordinal rank of ``level_sql``, which is null for unrecognised levels."""
    return f"try_element_at({literal_sql(RANKS[category], 'map<string, int>')}, {level_sql})"


def ordinal_rank(category: str) -> Column:
    return F.expr(rank_sql(category, quoted(category)))


def is_large() -> Column:
    return F.col("gr_liv_area") > LARGE_LIVING_AREA


def is_large_and_cheap() -> Column:
    return is_large() & (F.col(PRICE) < LOW_PRICE_THRESHOLD)


def find_unexplained_missing(homes: DataFrame) -> DataFrame:
    """Return one row per home and ``finding`` for nulls not explained by an absent amenity."""
    basement_missing = F.col("bsmt_exposure").isNull() & (F.col("total_bsmt_sf") > 0)
    veneer_missing = F.col("mas_vnr_type").isNull() | F.col("mas_vnr_area").isNull()
    findings = F.array(
        F.when(basement_missing, "basement"), F.when(veneer_missing, "veneer")
    )
    findings_df = homes.filter(basement_missing | veneer_missing).withColumn(
        "finding", F.explode(findings)
    )
    return findings_df.filter(F.col("finding").isNotNull())


def match_listed_ids(homes: DataFrame, exclusions_df: DataFrame) -> DataFrame:
    """Return distinct (list_name, id) pairs, flagging ids that are ``missing`` from ``homes``."""
    home_ids_df = homes.select(KEY, F.lit(True).alias("known"))
    joined_df = (
        exclusions_df.select("list_name", KEY)
        .distinct()
        .join(home_ids_df.hint("merge"), KEY, "left")
    )
    is_missing = F.col(KEY).isNotNull() & F.col("known").isNull()
    return joined_df.select("list_name", KEY, is_missing.alias("missing"))


def validate_exclusion_lists(matched_df: DataFrame, home_count: int) -> DataFrame:
    """Mark each list from ``match_listed_ids`` as applied, or as refused if any id is missing."""
    is_valid = F.col("missing_ids") == 0
    return (
        matched_df.groupBy("list_name")
        .agg(
            F.count(KEY).alias("listed_ids"), F.count_if("missing").alias("missing_ids")
        )
        .withColumns(
            {
                "verdict": F.when(is_valid, "applied").otherwise("refused"),
                "homes_before": F.lit(home_count).cast("bigint"),
                "homes_after": F.when(is_valid, home_count - F.col("listed_ids")),
            }
        )
    )


def apply_exclusion_lists(
    homes: DataFrame,
    exclusions_df: DataFrame,
    list_names: list[str],
    listed_id_count: int | None = None,
) -> DataFrame:
    """For each named list, return the homes it does not exclude, using a single join.

    If ``listed_id_count`` is known and small, the lists are broadcast to avoid shuffling ``homes``.
    """
    lists_by_id_df = (
        exclusions_df.filter(F.col("list_name").isin(list_names))
        .groupBy(KEY)
        .agg(F.collect_set("list_name").alias("_lists"))
    )
    if listed_id_count is not None:
        lists_by_id_df = lists_by_id_df.hint(
            "broadcast" if listed_id_count <= _MAX_BROADCAST_IDS else "merge"
        )
    all_lists = F.expr(literal_sql(list_names, "array<string>"))
    non_excluding_lists = F.coalesce(F.array_except(all_lists, "_lists"), all_lists)
    joined_df = homes.join(lists_by_id_df, KEY, "left")
    return joined_df.withColumn("list_name", F.explode(non_excluding_lists)).drop(
        "_lists"
    )
