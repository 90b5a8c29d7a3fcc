"""Run streaming jobs with exactly-once writes to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.warehouse import Step, Table, scratch_scope


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its micro-batch handler, and its result and state tables.

    The checkpoint is stored in the result table's folder, on the warehouse's shared storage. A table
    that is dropped and recreated gets a new checkpoint, so the source is reprocessed from the start.
    """

    source: DataFrame
    apply: Callable[[DataFrame, Step], None]
    result: Table
    state: Table | None = None
    output_mode: str = "append"

    def start(
        self,
        trigger_interval: str | None = None,
        compact_every: int = 500,
        retain_seconds: float = 24 * 3600,
    ) -> StreamingQuery:
        """Start the streaming query from its checkpoint.

        Without a `trigger_interval` such as "1 minute", the query processes all available data and stops.

        A running stream is the only writer to its tables, so it compacts them itself every
        `compact_every` micro-batches. It then purges data it replaced more than `retain_seconds` ago.
        """
        checkpoint_name = f"stream-{self.result.generation}"
        job_id = f"{self.result.spec.name} {checkpoint_name}"
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        if self.state and self.state.last_step(job_id) is None:
            # Any existing state belongs to a dropped result table and would be double-counted.
            self.state.drop()
            self.state.create()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                self.apply(batch, Step(job_id, batch_id))
            if (batch_id + 1) % compact_every == 0:
                for table in filter(None, [self.result, self.state]):
                    table.compact()
                    table.purge(retain_seconds)

        return (
            self.source.writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.result.path}/{checkpoint_name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, and read the result table."""
        self.start().awaitTermination()
        return self.result.read()
