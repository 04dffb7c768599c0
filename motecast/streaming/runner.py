"""File stream sources and exactly-once micro-batch commits to a store."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from motecast.scratch import scratch_location
from motecast.sources.filesystem import Folder
from motecast.sources.store import Commit, Store


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. A query tracks files by name and reads each once."""
    # Raise maxFileAge: by default, Spark ignores new files whose modification time is over a week old.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path)


def replay_table(
    df: DataFrame, columns: Sequence[str], num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as micro-batches to backfill a streaming job. Unselected columns are read as null."""
    spark = df.sparkSession
    selected_df = df.select(*columns)
    replay_dir = scratch_location(spark, "replay")
    selected_df.write.option(
        "maxRecordsPerFile", max(1, math.ceil(selected_df.count() / num_batches))
    ).parquet(replay_dir)
    num_files = Folder(spark, replay_dir).count("part-*")
    # Split the files evenly across batches, unless that would leave the last batch empty.
    files_per_batch = min(
        math.ceil(num_files / num_batches),
        (num_files - 1) // (num_batches - 1) if num_batches > 1 else num_files,
    )
    return read_parquet_stream(spark, replay_dir, df.schema, max(1, files_per_batch))


def start(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Commit], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch to ``store`` and checkpoints alongside its tables.

    The query processes all available files and stops, or runs at the trigger interval ``every``, such as
    ``"5 minutes"``. Spark may replay a micro-batch after a restart, so committed batches are skipped.
    """
    # Prevent a different streaming job from reusing this checkpoint and skipping the files recorded in it.
    store.fix_setting("stream columns", ", ".join(stream_df.columns))

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get("batch", -1):
            with store.commit({"batch": batch_id}) as commit:
                process_batch(batch_df, commit)

    return (
        stream_df.writeStream.foreachBatch(commit_once)
        .option("checkpointLocation", f"{store.location}/_checkpoint")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
