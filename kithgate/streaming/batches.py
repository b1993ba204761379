"""File stream sources and exactly-once micro-batch commits."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithgate.plans.staging import new_scratch_path, scratch_scope
from kithgate.session import settings_in_force
from kithgate.sources.schemas import ddl
from kithgate.sources.store import Change, Store, Version

# Without a watermark, state is unbounded and must be kept off-heap. Session settings override these defaults.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = Lock()


@dataclass(frozen=True)
class Inbox:
    """A landing directory for a feed's Parquet files.

    With a trigger `interval` such as '1 minute', the query keeps running. Otherwise it processes the available
    data and stops. Only the `deadline` stream sets a watermark, since dropping a late event could lose a revocation.

    `state_partitions` defaults to the session's shuffle partitions and cannot change after the query first starts.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Read incoming files as a streaming DataFrame using the table's declared schema."""
        reader = spark.readStream.schema(ddl(table))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


def create_replay_source(feed_df: DataFrame, num_batches: int) -> Inbox:
    """Create a source that replays a stored feed, unchanged, in approximately `num_batches` micro-batches."""
    spark = feed_df.sparkSession
    path = new_scratch_path(spark)
    feed_df.write.option(
        "maxRecordsPerFile", ceil(feed_df.count() / num_batches)
    ).parquet(path)
    files_per_batch = ceil(
        len(spark.read.schema(feed_df.schema).parquet(path).inputFiles()) / num_batches
    )
    return Inbox(
        path,
        files_per_batch,
        state_partitions=max(files_per_batch, spark.sparkContext.defaultParallelism),
    )


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    inbox: Inbox,
    stream_name: str,
    build_changes: Callable[[DataFrame, Version], Mapping[str, Change]],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits one store version per micro-batch.

    The batch ID is committed with the tables to make writes idempotent. If the query stops between the commit and
    its checkpoint, Spark replays the batch, which is then written to a no-op sink just to update streaming state.
    Anything `build_changes` publishes itself, for example by running a job, is part of the same transaction.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.latest().marks.get(stream_name, -1):
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.transaction() as txn_store:
            # Materialize the batch so that stateful operators run only once, however often it is reused.
            path = new_scratch_path(store.spark)
            batch_df.write.parquet(path)
            staged_df = store.spark.read.schema(batch_df.schema).parquet(path)
            changes = build_changes(staged_df, txn_store.latest())
            txn_store.latest().publish(changes, {stream_name: batch_id})

    trigger = (
        {"processingTime": inbox.interval} if inbox.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/streams/{stream_name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with _override_state_settings(
        store.spark, inbox.state_partitions
    ), settings_in_force(store.spark, settings or {}):
        return writer.start()


@contextmanager
def _override_state_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Apply state store settings only while a query starts, since it copies the session config at startup."""
    with _stream_start_lock:
        settings = {
            name: spark.conf.get(name, default)
            for name, default in STATE_DEFAULTS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with settings_in_force(spark, settings):
            yield
