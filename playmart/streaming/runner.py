"""Start streaming queries that write their micro-batches to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.plans.ledger import STREAMS_FOLDER
from playmart.tables import TableSpec, Warehouse

QUERY_ID_PROPERTY = "sql.streaming.queryId"

BatchWriter = Callable[[DataFrame, str], None]


def get_checkpoint_name(warehouse: Warehouse, targets: Sequence[TableSpec]) -> str:
    """Return a checkpoint name that is stable until a target table is dropped and recreated."""
    return "-".join(f"{table.name}-{warehouse.life_of(table)}" for table in targets)


def start(
    warehouse: Warehouse,
    targets: Sequence[TableSpec],
    stream: DataFrame,
    write_batch: BatchWriter,
    interval: str | None = None,
    output_mode: str = "append",
    source: str = "rows",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream`` and its load id to ``write_batch``.

    The checkpoint is stored alongside the tables and is tied to the current incarnation of
    ``targets``: if they are dropped and recreated, the stream restarts from the beginning. After a
    crash Spark replays the unfinished batch with the same rows and load id, so writes keyed by that
    id happen exactly once. The load id includes the query id, so a new query is not mistaken for a
    replay. Streams that write to the same tables are distinguished by their ``source`` name.

    With an ``interval`` such as '1 minute' the query keeps running. Without one it processes all
    available data and stops, which suits scheduled jobs.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
        write_batch(batch, f"stream-{query_id}-{batch_id:010d}")

    checkpoint_path = f"{warehouse.location}/{STREAMS_FOLDER}/{source}-{get_checkpoint_name(warehouse, targets)}"
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
