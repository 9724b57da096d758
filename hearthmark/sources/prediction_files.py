"""Read semicolon-delimited out-of-fold prediction files, resolving columns by each file's header."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from hearthmark.functions.errors import PREDICTION
from hearthmark.runtime import DataError
from hearthmark.schema import KEY, PRICE
from hearthmark.sources.folders import CSV_OPTIONS, Folder, ScratchSpace

_REQUIRED_COLUMN_TYPES = {
    KEY: "bigint",
    "fold": "int",
    PRICE: "double",
    PREDICTION: "double",
}


def read_prediction_files(
    spark: SparkSession, files_dir: str, scratch: ScratchSpace
) -> DataFrame:
    """Read (experiment, id, fold, sale_price, prediction_log) from a folder's ``*.csv`` files.

    Columns are resolved by name, so column order, extra columns and a byte order mark have no
    effect. Malformed numbers become null. If a file has no ``experiment`` column, the name of its
    top-level file or subfolder in ``files_dir`` is used. For an experiment's versioned output
    folder, the latest ``oof`` is read, whether compressed or not.
    """
    folder = Folder(spark, Folder(spark, files_dir).uri())
    entries = [
        folder / name for name in folder.children() if not name.startswith(("_", "."))
    ]
    paths = [
        (
            latest_run / "oof"
            if (latest_run := next(entry.editions(), None))
            else entry
        ).path
        for entry in entries
    ]
    if not paths:
        raise DataError(f"{files_dir} holds no prediction files.")

    def create_reader() -> DataFrameReader:
        return spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="{*.csv,part-*.csv.gz}"
        )

    headers_df = scratch.save(_read_headers(create_reader().text(paths)))
    missing_columns_df = headers_df.withColumn(
        "absent", F.array_except(F.lit(list(_REQUIRED_COLUMN_TYPES)), "names")
    )
    if invalid_header := missing_columns_df.filter("size(absent) > 0").first():
        raise DataError(
            f"{invalid_header.file} lacks {', '.join(invalid_header.absent)}."
        )
    max_columns = headers_df.agg(F.max(F.size("names"))).first()[0] or 1

    def get_field(name: str) -> Column:
        return F.get("fields", F.array_position("names", name).cast("int") - 1)

    schema = ", ".join(f"field_{position} string" for position in range(max_columns))
    raw_df = create_reader().csv(paths, schema, ";", **CSV_OPTIONS)
    decoded_path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    default_experiment = F.regexp_replace(
        F.split(decoded_path, "/")[folder.path.count("/") + 1], r"\.csv$", ""
    )
    return (
        raw_df.selectExpr("_metadata.file_path AS file", "array(*) AS fields")
        .join(headers_df, "file")
        .select(
            F.coalesce(get_field("experiment"), default_experiment).alias("experiment"),
            *(
                get_field(name).try_cast(data_type).alias(name)
                for name, data_type in _REQUIRED_COLUMN_TYPES.items()
            ),
        )
    )


def _read_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with the column ``names`` from its header line."""
    first_line = F.min_by("value", "arrival")
    return (
        lines_df.selectExpr(
            "_metadata.file_path AS file", "value", "_metadata.file_block_start AS at"
        )
        .withColumn("arrival", F.struct("at", F.monotonically_increasing_id()))
        .groupBy("file")
        .agg(F.split(F.regexp_replace(first_line, '^\ufeff|"', ""), ";").alias("names"))
    )
