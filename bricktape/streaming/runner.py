"""Start streaming queries that checkpoint alongside their output, so they can resume on restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bricktape.storage import files


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its batch id.

    The last batch may be replayed after a restart. ``every`` is the trigger interval, such as
    ``"1 minute"``; without it, the query processes all available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", files.join(output, "_stream_progress"))
        .trigger(**trigger)
        .start()
    )
