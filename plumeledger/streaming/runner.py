"""Helpers for starting streaming queries against a store and awaiting their termination."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeledger.sources.stored import Store

# State grows with the number of keys, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines
    them map-side. A row is new if its earliest and latest batch timestamps are equal.
    """
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def pre_aggregate(df: DataFrame, value_col: str, agg_func: str) -> DataFrame:
    """Partially aggregate ``value_col`` (``sum`` or ``max``) by all other columns, without a shuffle.

    Spark does not allow a streaming aggregation before a stateful function. This map-side combine
    reduces the skew that hot keys would cause in that function's tasks.
    """
    key_cols = [name for name in df.columns if name != value_col]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(key_cols, use_threads=False)
                .aggregate([(value_col, agg_func)])
            )
            yield from aggregated.rename_columns([*key_cols, value_col]).select(
                batch.schema.names
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)


def computing_once(
    write: Callable[[DataFrame, int], object],
) -> Callable[[DataFrame, int], None]:
    """Decorate ``write`` to cache its micro-batch, avoiding recomputation across multiple actions."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return write_cached


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    write: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's updated rows and ID to ``write``, which must be idempotent.

    The query triggers at the given ``interval`` (e.g. ``"5 minutes"``), or else processes all available input
    and stops. The state store defaults apply only to this query and never override session settings.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    conf = store.spark.conf
    unset_keys = [key for key in _STATE_STORE_CONF if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_STORE_CONF[key])
    try:
        return writer.start(checkpointLocation=f"{store.root}/checkpoints/{name}")
    finally:
        for key in unset_keys:
            conf.unset(key)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
