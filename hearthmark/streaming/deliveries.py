"""Incrementally load CSV deliveries and corrections into a typed table of sold homes."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.runtime import run_concurrently, persisted
from hearthmark.schema import KEY, TABLE_SCHEMAS
from hearthmark.sources import deliveries
from hearthmark.sources.folders import Folder
from hearthmark.sources.keyed_table import KeyedTable
from hearthmark.sources.tables import stream_table
from hearthmark.streaming.queries import run_stream


def current_homes(folder: Folder) -> KeyedTable:
    """Return the table of the latest accepted record per id, by export time, not arrival time."""
    schema = f"file_name string, line_no bigint, exported_at timestamp, {TABLE_SCHEMAS['homes_sold']}"
    return KeyedTable(folder / "homes", schema, [KEY], deliveries.VERSION_COLUMNS)


def open_rejected_lines_table(folder: Folder) -> KeyedTable:
    schema = f"{TABLE_SCHEMAS['home_csv_lines']}, reason string"
    return KeyedTable(
        folder / "rejected", schema, ["file_name", "line_no"], ["exported_at"]
    )


def stream_load_home_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert incoming records by id, quarantine rejected lines, and return the stored homes."""
    folder = Folder.for_output(spark, output_dir, "current_homes")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(deliveries.parse_lines(batch_df)) as parsed_df:
            upserts = [
                lambda: current_homes(folder).upsert(
                    deliveries.get_accepted_homes(parsed_df)
                ),
                lambda: open_rejected_lines_table(folder).upsert(
                    deliveries.get_rejected_lines(parsed_df)
                ),
            ]
            run_concurrently(batch_df.sparkSession, upserts)

    lines_df = stream_table(spark, data_dir, "home_csv_lines", files_per_batch)
    run_stream(lines_df.writeStream.foreachBatch(upsert_batch), folder, interval)
    return deliveries.with_feature_arrays(
        current_homes(folder).read(), KEY, "file_name", "line_no"
    )
