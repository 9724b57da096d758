"""General-purpose column expressions.

Per-feature expressions are written as SQL strings, because building hundreds of them from
``Column`` objects takes longer than executing them.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. The result is never null."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def is_positive(value: str) -> Column:
    return is_finite(value) & (F.col(value) > 0)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def literal_sql(value: list | dict, data_type: str) -> str:
    """Build SQL for an array or map literal, safely escaping any strings it contains."""
    escaped_json = json.dumps(value).replace("'", "\\u0027").replace("$", "\\u0024")
    return f"from_json(r'{escaped_json}', '{data_type}')"


def choice_sql(values: Sequence, data_type: str, index_expr: str) -> str:
    """Build SQL that selects the literal in ``values`` at the 1-based index ``index_expr``."""
    return (
        f"element_at({literal_sql(list(values), f'array<{data_type}>')}, {index_expr})"
    )


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up the element of ``names`` at the 0-based index in the column ``index_col``."""
    return F.expr(choice_sql(names, "string", f"{index_col} + 1"))


def select_once(*columns: Column) -> Column:
    """Evaluate named columns once so that downstream filters and projections reuse the results.

    Otherwise the optimiser inlines an expensive expression into every reference to its column.
    """
    return F.inline_outer(F.array(F.struct(*columns)))


def safe_folder_name(col_name: str) -> Column:
    """Build a readable directory name that is unique even on case-insensitive file systems."""
    sanitised = F.regexp_replace(F.substring(col_name, 1, 60), "[^A-Za-z0-9_]", "_")
    return F.concat_ws("-", sanitised, F.substring(F.md5(col_name), 1, 16))
