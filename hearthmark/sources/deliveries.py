"""Parse and strictly validate raw CSV lines of home records.

Spark's CSV reader supports only one null token, tolerates stray quotes and reports no reason or
line number for a malformed record, so lines are split and validated with built-in functions instead.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmark.functions.columns import array_sql, literal_sql
from hearthmark.runtime import DataError, checkpoint_dataframe, persisted
from hearthmark.schema import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PRICE,
    SOLD_COLUMN_TYPES,
)

# The only strings parsed as null. 'None' is a valid category level.
NULL_TOKENS = ("", "NA")

# Sort order for deduplication: the last line for each id is its current sale.
VERSION_COLUMNS = ("exported_at", "file_name", "line_no")

# Matches a field and its trailing comma. A field is either quoted, with inner quotes doubled,
# or contains no quotes or commas.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_INTEGER_PATTERN = r"\A(-?[0-9]++)(?:\.0)?\z"
_LINE_COLUMNS = ("file_name", "line_no", "exported_at", "line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into a DataFrame of numbered lines, like ``home_csv_lines``.

    Large files are read in splits, so a line number is the position within its split plus the
    line count of all preceding splits.
    """
    split_keys = ["file_name", "split_start"]
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.monotonically_increasing_id().alias("arrival"),
        F.col("value").alias("line_text"),
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .count()
        .select(
            *split_keys,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("offset"),
        )
    )
    position = F.row_number().over(Window.partitionBy(*split_keys).orderBy("arrival"))
    numbered_df = lines_df.withColumn("position", position).join(offsets_df, split_keys)
    return numbered_df.withColumn("line_no", F.expr("offset + position")).select(
        *_LINE_COLUMNS
    )


def parse_lines(
    lines_df: DataFrame, column_types: Mapping[str, str] = SOLD_COLUMN_TYPES
) -> DataFrame:
    """Deduplicate and parse lines, setting ``status`` to 'header', 'accepted' or 'rejected'.

    Rejected lines have a ``reason``. ``column_types`` declares the fields in order, with the id
    first and the price, if any, last.
    """
    numeric_columns = _get_numeric_columns(column_types)
    split_sql = f"""if(contains(line_text, '"'),
        regexp_extract_all(line_text || ',', r'{_CSV_FIELD_PATTERN}', 1), split(line_text, ','))"""
    unquote_sql = """transform(raw, field -> if(startswith(field, '"'),
        replace(substring(field, 2, length(field) - 2), '""', '"'), field))"""
    null_tokens_sql = literal_sql(list(NULL_TOKENS), "array<string>")
    is_bigint_sql = array_sql(
        str(column_types[name] == "bigint") for name in numeric_columns
    )
    malformed_columns_sql = f"""filter({literal_sql(numeric_columns, "array<string>")}, (name, i) ->
        texts[i] IS NOT NULL
        AND if({is_bigint_sql}[i], numbers[i], try_cast(numbers[i] AS int)) IS NULL)"""
    reason_sql = f"""CASE
        WHEN line_no = 1 THEN NULL
        WHEN array_join(raw, ',') != line_text THEN 'misplaced quote'
        WHEN size(raw) != {len(column_types)} THEN size(raw) || ' fields instead of {len(column_types)}'
        WHEN size(bad) > 0 THEN 'malformed number in ' || array_join(bad, ', ')
        WHEN element_at(numbers, 1) IS NULL THEN 'no id'
        WHEN {PRICE in column_types} AND coalesce(element_at(numbers, -1), 0) <= 0 THEN 'no price above 0'
    END"""
    positions_sql = array_sql(
        str(list(column_types).index(name)) for name in numeric_columns
    )
    column_exprs = {
        "raw": split_sql,
        "fields": f"transform({unquote_sql}, text -> if(array_contains({null_tokens_sql}, text), NULL, text))",
        "texts": f"transform({positions_sql}, position -> get(fields, position))",
        "numbers": f"""transform(texts,
            text -> try_cast(regexp_extract(text, r'{_INTEGER_PATTERN}', 1) AS bigint))""",
        "bad": malformed_columns_sql,
        "reason": reason_sql,
        "status": "if(line_no = 1, 'header', if(reason IS NULL, 'accepted', 'rejected'))",
    }
    parsed_df = lines_df.select(*_LINE_COLUMNS).distinct()
    for name, sql in column_exprs.items():
        parsed_df = parsed_df.withColumn(name, F.expr(sql))
    return parsed_df.drop("raw", "texts", "bad")


def get_accepted_homes(
    parsed_df: DataFrame, column_types: Mapping[str, str] = SOLD_COLUMN_TYPES
) -> DataFrame:
    """Return the accepted lines as source metadata followed by typed columns."""
    numeric_columns = _get_numeric_columns(column_types)
    column_exprs = [
        (
            f"cast(numbers[{numeric_columns.index(name)}] AS {data_type}) AS {name}"
            if name in numeric_columns
            else f"fields[{position}] AS {name}"
        )
        for position, (name, data_type) in enumerate(column_types.items())
    ]
    accepted_df = parsed_df.filter(F.col("status") == "accepted")
    return accepted_df.selectExpr("file_name", "line_no", "exported_at", *column_exprs)


def read_homes_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read homes from CSV files, raising ``DataError`` if any line is rejected."""
    with persisted(parse_lines(read_lines(spark, path), column_types)) as parsed_df:
        if rejected_row := get_rejected_lines(parsed_df).first():
            raise DataError(
                f"Line {rejected_row.line_no} of {rejected_row.file_name}: {rejected_row.reason}."
            )
        return checkpoint_dataframe(
            get_accepted_homes(parsed_df, column_types).select(*column_types)
        )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("status") == "rejected").select(
        *_LINE_COLUMNS, "reason"
    )


def with_feature_arrays(homes_df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns``, the ``numbers`` and ``categories`` feature arrays, and the price."""
    array_exprs = [
        f"{array_sql(NUMERIC_FEATURES)} AS numbers",
        f"{array_sql(CATEGORICAL_FEATURES)} AS categories",
    ]
    return homes_df.selectExpr(*leading_columns, *array_exprs, PRICE)


def _get_numeric_columns(column_types: Mapping[str, str]) -> list[str]:
    return [name for name, data_type in column_types.items() if data_type != "string"]
