"""Trigger and checkpoint handling for streaming queries."""

from pyspark.sql.streaming import DataStreamWriter

from hearthmark.sources.folders import Folder


def run_stream(writer: DataStreamWriter, folder: Folder, interval: str | None) -> None:
    """Process available data and stop, or keep triggering if given an ``interval`` like '1 minute'.

    The checkpoint is stored in ``folder``, so the next run resumes where this one ended, even
    after a failure.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", (folder / "progress").path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
