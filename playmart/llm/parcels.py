"""Shuffle many small records as a few compressed messages.

A Spark row costs several times the space and time of a record that is only a few bytes long, so each
task batches its records for one block into a single row, a message. With very many blocks, messages
would be nearly empty; records are then routed over several shuffles, one digit of the block id at a
time, as in radix partitioning. This keeps batching effective at any input size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from playmart.llm.batches import run_start_mask
from playmart.session import get_shuffle_partitions

MESSAGE_DDL = "block int, parcel binary"
_MESSAGE_SCHEMA = pa.schema([("block", pa.int32()), ("parcel", pa.binary())])


def by_block(rows: DataFrame, n_blocks: int) -> GroupedData:
    """Group by ``block``, partitioning round-robin. Hashing would skew some tasks to 3x their share."""
    n_partitions = min(n_blocks, get_shuffle_partitions(rows.sparkSession))
    return rows.repartitionById(n_partitions, "block").groupBy("block")


@dataclass(frozen=True)
class ShuffleChannel:
    """Routes records with the given `fields` between blocks numbered from 0 to ``blocks - 1``.

    Every record also has a ``sender`` and a ``receiver``. A block writes to at most `fan_out` others
    per shuffle.
    """

    fields: pa.Schema
    blocks: int
    fan_out: int

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            [("sender", pa.int32()), ("receiver", pa.int32()), *self.fields]
        )

    def records(self, sender: int, receivers: np.ndarray, **columns) -> pa.Table:
        """Build a table of records from `columns`, filling omitted columns with nulls."""
        provided = {
            "sender": np.full(len(receivers), sender),
            "receiver": receivers,
            **columns,
        }
        arrays = [
            provided.get(field.name, pa.nulls(len(receivers))) for field in self.schema
        ]
        return pa.table(arrays, schema=self.schema)

    def pack(self, *records: pa.Table, hop: int = 0) -> pa.Table:
        """Compress `records` into one message per next-hop block, with schema :data:`MESSAGE_DDL`."""
        table = pa.concat_tables([self.schema.empty_table(), *records])
        stride = self._units()[hop]
        if not table.num_rows:
            return _MESSAGE_SCHEMA.empty_table()
        next_hops = (
            table["receiver"].to_numpy() // stride * stride
            + table["sender"].to_numpy() % stride
        )
        order = np.argsort(next_hops, kind="stable")
        next_hops, (batch,) = (
            next_hops[order],
            table.take(order).combine_chunks().to_batches(),
        )
        run_starts = np.flatnonzero(run_start_mask(next_hops))
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(batch[start:end].serialize())
            for start, end in pairwise([*run_starts, len(next_hops)])
        ]
        return pa.table([next_hops[run_starts], payloads], schema=_MESSAGE_SCHEMA)

    def unpack(self, messages: pa.Table) -> pa.Table:
        schema = self.schema
        decompress = zstandard.ZstdDecompressor().decompress
        batches = [
            pa.ipc.read_record_batch(decompress(payload.as_buffer()), schema)
            for payload in messages["parcel"]
        ]
        return pa.Table.from_batches(batches, schema).combine_chunks()

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Route messages to their receivers and group them by destination ``block``."""
        for hop in range(1, len(self._units())):
            messages = self._relay(messages, hop)
        return by_block(messages, self.blocks)

    def _relay(self, messages: DataFrame, hop: int) -> DataFrame:
        return by_block(messages, self.blocks).applyInArrow(
            lambda incoming: self.pack(self.unpack(incoming), hop=hop), MESSAGE_DDL
        )

    def _units(self) -> list[int]:
        """Return the place value of the receiver id digit that each shuffle routes on."""
        hops = next(n for n in count(1) if self.fan_out**n >= self.blocks)
        base = next(
            n
            for n in count(math.floor(self.blocks ** (1 / hops)))
            if n**hops >= self.blocks
        )
        return [base**power for power in reversed(range(hops))]
