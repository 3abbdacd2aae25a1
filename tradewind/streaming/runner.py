"""Run streaming jobs against a warehouse and replay stored tables as streams."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewind.sources.tables import Tables
from tradewind.specs import TableSpec
from tradewind.storage.scratch import scratch_folder, scratch_scope
from tradewind.storage.warehouse import Warehouse

# Number of deliveries that `replay` splits each source table into.
NUM_DELIVERIES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its `foreachBatch` handler, checkpointed in the warehouse.

    Attributes:
        warehouse: The warehouse that stores the job's checkpoint.
        name: Unique job name, used in the checkpoint location.
        rows: The streaming DataFrame.
        write_batch: Handler called with each micro-batch and its ID. Must be idempotent, because
            Spark retries an unfinished batch with the same rows and ID after a failure.
        is_aggregate: Whether `rows` is a streaming aggregation, written in complete output mode.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    is_aggregate: bool = False

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with a trigger, such as `processingTime="1 hour"`."""
        writer = (
            self.rows.writeStream.foreachBatch(scratch_scope()(self.write_batch))
            .outputMode("complete" if self.is_aggregate else "append")
            .option(
                "checkpointLocation", f"{self.warehouse.root.uri}/_streams/{self.name}"
            )
            .trigger(**trigger)
        )
        if not self.is_aggregate:
            return writer.start()
        # Every micro-batch commits files for each state partition, and the partition count is fixed
        # on the first run. The aggregation state is small, so cap the count at the number of cores.
        spark = self.rows.sparkSession
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            min(int(original_partitions), spark.sparkContext.defaultParallelism),
        )
        try:
            return writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()


def read_deliveries(
    spark: SparkSession, landing_dir: str, spec: TableSpec
) -> DataFrame:
    """Stream Parquet deliveries from `landing_dir`. Each must be moved in as a complete subfolder."""
    return spark.readStream.schema(spec.schema).parquet(f"{landing_dir}/*")


@scratch_scope()
def replay(
    tables: Tables,
    sources: Sequence[TableSpec],
    order: Column,
    make_job: Callable[..., StreamJob],
) -> None:
    """Replay stored tables, complete and unmodified, through a streaming job in several deliveries.

    Each row is assigned to delivery `order` modulo `NUM_DELIVERIES`. `make_job` receives one stream
    per source. The job stops after each delivery and restarts from its checkpoint, as it would
    under a scheduler.
    """
    spark = tables.spark
    replay_dir = scratch_folder(tables.spark, "replay")
    outbox_dirs = [replay_dir / f"outbox/{spec.name}" for spec in sources]
    landing_dirs = [(replay_dir / f"landing/{spec.name}").create() for spec in sources]
    for spec, outbox_dir in zip(sources, outbox_dirs):
        source_df = tables.read(spec).withColumn(
            "delivery", F.pmod(order, NUM_DELIVERIES)
        )
        source_df.write.partitionBy("delivery").parquet(outbox_dir.uri)
    for delivery_id in range(NUM_DELIVERIES):
        for outbox_dir, landing_dir in zip(outbox_dirs, landing_dirs):
            if f"delivery={delivery_id}" in outbox_dir:
                outbox_dir.move(
                    f"delivery={delivery_id}", landing_dir, str(delivery_id)
                )
        streams = [
            read_deliveries(spark, folder.uri, spec)
            for folder, spec in zip(landing_dirs, sources)
        ]
        make_job(*streams).catch_up()
