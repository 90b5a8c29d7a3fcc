"""Exact substring deduplication using a depth-limited suffix sort.

A window is the first `threshold` bytes of a suffix. Suffixes are radix-sorted only to that depth, so
the remaining ties are exactly the duplicate windows. Hashes are used only for partitioning;
duplicates are detected by comparing bytes.

Shuffling every suffix would move fifty times the corpus size. Instead, documents are partitioned into
blocks of a few megabytes in a single shuffle that all steps reuse, and:

1. each block emits the anchors of its windows (see :func:`find_anchor_runs`);
2. each anchor's reducer reports whether it occurs in multiple documents, as any duplicate must;
3. blocks send runs of windows with shared anchors to that reducer, sending each run's bytes once;
4. the reducer sorts those suffixes and reports the windows that also occur in an earlier document;
5. blocks remove the spans covered by those windows.

An anchor is hot if it has too many windows for one task. Each block sorts its hot-anchor windows
locally and sends one representative per group to a reducer chosen by hashing the whole window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from playmart.llm.batches import (
    TextBuffer,
    run_start_mask,
    map_cogroups,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)
from playmart.llm.corpus import estimate_row_bytes, row_key_columns, text_or_empty
from playmart.llm.parcels import MESSAGE_DDL, ShuffleChannel, by_block
from playmart.llm.suffixes import (
    WindowRuns,
    find_anchor_runs,
    group_suffixes_by_prefix,
    build_single_window_runs,
    min_per_group,
)
from playmart.session import add_library_to_worker_path, get_shuffle_partitions
from playmart.warehouse import materialize

_LOAD_UNIT = 32
_LANES = 32
_WINDOWS_PER_SORT = 1 << 18

_ANCHOR_SCHEMA = pa.schema(
    {"tag": pa.uint32(), "load": pa.uint32(), "in_several": pa.bool_()}
)
_HOT_ANCHOR_SCHEMA = pa.schema({"tag": pa.uint32(), "is_hot": pa.bool_()})
# Duplicate windows. If leader is set, a single window that is a duplicate if the one at that position is.
_MATCH_SCHEMA = pa.schema(
    {"start": pa.int32(), "count": pa.int32(), "leader": pa.int32()}
)
# A run with null text is a match already resolved by its source block.
_RUN_SCHEMA = pa.schema(
    [
        *_MATCH_SCHEMA,
        ("lane", pa.uint8()),
        ("seniority", pa.int64()),
        ("text", pa.binary()),
    ]
)


def find_duplicate_spans(
    docs: DataFrame,
    threshold: int = 50,
    *,
    block_bytes: int = 8 << 20,
    fan_out: int = 4096,
) -> DataFrame:
    """Find and remove every `threshold`-byte window that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (``start`` and exclusive
    ``end``, in UTF-8 bytes) and ``kept`` bytes. Windows are matched against the original input and never
    cross document boundaries. Null text is treated as empty, and text shorter than the threshold is
    unchanged. Rows with the same id are not deduplicated against each other, and null ids sort last.
    Empty input returns no rows; other columns are ignored.

    `block_bytes` limits how much text a task processes at a time, unless a single document is larger.
    Neither it nor `fan_out` (see :class:`ShuffleChannel`) affects the result.
    """
    passthrough = struct("doc_id")
    deduped = _deduplicate(
        docs, passthrough, threshold, block_bytes, fan_out, whole_characters=False
    )
    return deduped.select("carried.doc_id", "n_bytes", "spans", "kept")


def cut_repeats(
    docs: DataFrame,
    threshold: int = 50,
    *,
    block_bytes: int = 8 << 20,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from ``text``, keeping all rows and columns.

    Partially covered characters are removed entirely, so text remains valid UTF-8. Null text stays null,
    and fully duplicated text becomes empty. The other columns also count towards `block_bytes`.
    """
    passthrough = struct("*").withField("text", when(isnotnull("text"), ""))
    deduped = _deduplicate(
        docs, passthrough, threshold, block_bytes, fan_out, whole_characters=True
    )
    text = concat("carried.text", col("kept").cast("string"))
    return deduped.select(col("carried").withField("text", text).alias("row")).select(
        "row.*"
    )


def _deduplicate(
    docs: DataFrame,
    passthrough: Column,
    threshold: int,
    block_bytes: int,
    fan_out: int,
    whole_characters: bool,
) -> DataFrame:
    if threshold < 1 or fan_out < 2:
        raise ValueError("the threshold must be at least 1 and the fan-out at least 2")
    spark = docs.sparkSession
    add_library_to_worker_path(spark)
    rows = docs.select(
        *row_key_columns(), text_or_empty().alias("text"), passthrough.alias("carried")
    )
    rows, total_bytes = _measure_and_salt(rows, block_bytes)
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    # Round up so that every task gets the same number of blocks.
    n_blocks += -n_blocks % min(n_blocks, get_shuffle_partitions(spark))
    steps = _DedupSteps(
        threshold, n_blocks, fan_out, block_bytes // _LANES, whole_characters
    )

    def group_blocks() -> GroupedData:
        # Re-alias the columns so that Spark can disambiguate the three reads.
        block_id = pmod(xxhash64("seniority", "digest"), n_blocks).cast("int")
        return by_block(
            rows.select(
                block_id.alias("block"), *(col(c).alias(c) for c in rows.columns)
            ),
            n_blocks,
        )

    anchors = group_blocks().applyInArrow(
        lambda block: steps.announce(block), MESSAGE_DDL
    )
    responses = (
        steps.route(_ANCHOR_SCHEMA)
        .deliver(anchors)
        .applyInArrow(lambda msgs: steps.answer(msgs), MESSAGE_DDL)
    )
    cogrouped = group_blocks().cogroup(
        steps.route(_HOT_ANCHOR_SCHEMA).deliver(responses)
    )
    runs = cogrouped.applyInArrow(
        lambda block, msgs: steps.send_runs(block, msgs), MESSAGE_DDL
    )
    matches = (
        steps.route(_RUN_SCHEMA)
        .deliver(runs)
        .applyInArrow(lambda msgs: steps.judge(msgs), MESSAGE_DDL)
    )
    schema = StructType.fromDDL(
        "n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    )
    schema.add("carried", rows.schema["carried"].dataType)
    return map_cogroups(
        group_blocks(), steps.route(_MATCH_SCHEMA).deliver(matches), steps.cut, schema
    )


def _measure_and_salt(rows: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows and their total bytes, salting all digests if one row's duplicates overflow a block.

    Salted rows are materialized because every step must assign each row to the same block.
    """
    size = F.sum(estimate_row_bytes(rows))
    key_stats = rows.groupBy("seniority", "digest").agg(
        count("*").alias("copies"), size.alias("size")
    )
    total, is_skewed = key_stats.selectExpr(
        "coalesce(sum(size), 0)", f"some(copies > 1 AND size > {block_bytes})"
    ).first()
    if is_skewed:
        rows = materialize(
            rows.withColumn("digest", xxhash64("digest", monotonically_increasing_id()))
        )
    return rows, total


class _DocumentBlock:
    """A block's documents, sorted by id so that their offsets are the same in every step."""

    def __init__(self, rows: pa.Table) -> None:
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([("seniority", "ascending"), ("digest", "ascending")])
        self.texts = TextBuffer.of(self.rows["text"])

    def seniority_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["seniority"].to_numpy()[self.texts.holding(positions)]


@dataclass(frozen=True)
class _DedupSteps:
    """The five deduplication steps, each run on a single block or reducer."""

    width: int
    n_blocks: int
    fan_out: int
    hot_windows: int
    whole_characters: bool

    def route(self, schema: pa.Schema) -> ShuffleChannel:
        return ShuffleChannel(schema, self.n_blocks, self.fan_out)

    def announce(self, rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        channel = self.route(_ANCHOR_SCHEMA)
        runs = self._runs(block)
        runs, doc_indices = (
            runs.only(order := np.argsort(runs.anchors)),
            block.texts.holding(runs.starts)[order],
        )
        group_starts = np.flatnonzero(run_start_mask(runs.anchors))
        anchors = channel.records(
            block.number,
            runs.anchors[group_starts] >> 32,
            tag=runs.anchors[group_starts].astype(np.uint32),
            load=-(-np.add.reduceat(runs.counts, group_starts) // _LOAD_UNIT),
            in_several=np.minimum.reduceat(doc_indices, group_starts)
            < np.maximum.reduceat(doc_indices, group_starts),
        )
        return channel.pack(anchors)

    def answer(self, messages: pa.Table) -> pa.Table:
        anchors = self.route(_ANCHOR_SCHEMA).unpack(messages)
        channel = self.route(_HOT_ANCHOR_SCHEMA)
        tag_ids = anchors["tag"].combine_chunks().dictionary_encode().indices.to_numpy()
        is_shared = (np.bincount(tag_ids, 1 + anchors["in_several"].to_numpy()) > 1)[
            tag_ids
        ]
        is_hot = (
            np.bincount(tag_ids, anchors["load"].to_numpy()) * _LOAD_UNIT
            > self.hot_windows
        )[tag_ids]
        reducer_id = messages["block"][0].as_py()
        responses = channel.records(
            reducer_id, anchors["sender"], tag=anchors["tag"], is_hot=is_hot
        )
        return channel.pack(responses.filter(is_shared))

    def send_runs(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        responses = self.route(_HOT_ANCHOR_SCHEMA).unpack(messages)
        shared_anchors = (
            responses["sender"].to_numpy().astype(np.uint64) << 32
            | responses["tag"].to_numpy()
        )
        runs = self._runs(block)
        is_hot = responses["is_hot"].take(
            pc.index_in(runs.anchors, pa.array(shared_anchors))
        )
        regular_runs = runs.only(~is_hot.fill_null(True).to_numpy())
        hot_runs = runs.only(is_hot.fill_null(False).to_numpy())
        records = [self._run_records(block, regular_runs)]
        for chunk in slice_by_size(hot_runs.counts, 4 * _WINDOWS_PER_SORT):
            records.extend(self._condense(block, hot_runs.only(chunk)))
        return self.route(_RUN_SCHEMA).pack(*records)

    def judge(self, messages: pa.Table) -> pa.Table:
        runs = self.route(_RUN_SCHEMA).unpack(messages)
        channel = self.route(_MATCH_SCHEMA)
        matches = [runs.select(channel.schema.names).filter(runs["text"].is_null())]
        lanes = runs["lane"].fill_null(_LANES).to_numpy()
        windows_per_lane = np.bincount(lanes, runs["count"].to_numpy(), _LANES)[
            :_LANES
        ].astype(np.int64)
        for chunk in slice_by_size(windows_per_lane, _WINDOWS_PER_SORT):
            chunk_runs = runs.filter((chunk.start <= lanes) & (lanes < chunk.stop))
            if chunk_runs.num_rows:
                receivers, starts, counts = self._repeated_windows(chunk_runs)
                reducer_id = messages["block"][0].as_py()
                matches.append(
                    channel.records(reducer_id, receivers, start=starts, count=counts)
                )
        return channel.pack(*matches)

    def cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        data, offsets = block.texts
        starts, ends = self._covered_spans(
            block.texts, self.route(_MATCH_SCHEMA).unpack(messages)
        )
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = offsets[block.texts.holding(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        deduped_texts = TextBuffer(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        )
        return pa.table(
            {
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": deduped_texts.to_arrow().cast(pa.binary()),
                "carried": block.rows["carried"],
            }
        )

    def _runs(self, block: _DocumentBlock) -> WindowRuns:
        # Longer anchors produce fewer false positives; shorter ones produce longer runs.
        return self._with_homes(
            find_anchor_runs(block.texts, self.width, math.ceil(0.56 * self.width))
        )

    def _with_homes(self, runs: WindowRuns) -> WindowRuns:
        """Encode each anchor as its reducer id in the high 32 bits and a tag in the low 32 bits."""
        return runs._replace(
            anchors=(runs.anchors >> 32) % self.n_blocks << 32
            | runs.anchors & 0xFFFFFFFF
        )

    def _run_records(self, block: _DocumentBlock, runs: WindowRuns) -> pa.Table:
        lengths = runs.counts + self.width - 1
        parts = [
            block.texts.data[concat_ranges(runs.starts[p], lengths[p])]
            for p in slice_by_size(lengths, 1 << 18)
        ]
        return self.route(_RUN_SCHEMA).records(
            block.number,
            runs.anchors >> 32,
            start=runs.starts,
            count=runs.counts,
            lane=runs.anchors % _LANES,
            seniority=block.seniority_at(runs.starts),
            text=TextBuffer(
                np.concatenate([np.zeros(0, np.uint8), *parts]),
                lengths_to_offsets(lengths),
            ).to_arrow(),
        )

    def _condense(
        self, block: _DocumentBlock, hot_runs: WindowRuns
    ) -> Iterator[pa.Table]:
        """Deduplicate hot windows locally, sending only each group's first window (its leader) to a reducer."""
        windows = concat_ranges(hot_runs.starts, hot_runs.counts)
        channel = self.route(_RUN_SCHEMA)
        suffixes, groups = group_suffixes_by_prefix(
            block.texts.data, windows, self.width
        )
        leaders = windows.copy()
        position_order = np.argsort(suffixes)
        indices = np.searchsorted(windows, suffixes[position_order])
        leaders[indices] = min_per_group(suffixes, groups)[position_order]
        is_leader = leaders == windows
        yield self._run_records(
            block,
            self._with_homes(
                build_single_window_runs(
                    block.texts.data, windows[is_leader], self.width
                )
            ),
        )

        def build_local_records(start: np.ndarray, **columns: np.ndarray) -> pa.Table:
            return channel.records(
                block.number, np.full(len(start), block.number), start=start, **columns
            )

        is_duplicate = block.seniority_at(windows) > block.seniority_at(leaders)
        starts, counts = _find_consecutive_runs(windows[is_duplicate])
        yield build_local_records(starts, count=counts)
        is_follower = ~is_leader & ~is_duplicate
        yield build_local_records(
            windows[is_follower],
            count=np.ones(is_follower.sum(), np.int32),
            leader=leaders[is_follower],
        )

    def _repeated_windows(
        self, runs: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block, start and count of each run of windows that also occur in an earlier document."""
        texts = TextBuffer.of(runs["text"])
        windows = concat_ranges(texts.offsets[:-1], runs["count"].to_numpy())
        suffixes, groups = group_suffixes_by_prefix(texts.data, windows, self.width)
        run_indices = np.repeat(
            np.arange(runs.num_rows, dtype=np.int32), np.diff(texts.offsets)
        )[suffixes]
        doc_order = runs["seniority"].to_numpy()[run_indices]
        is_duplicate = doc_order > min_per_group(doc_order, groups)
        source_positions = (
            runs["sender"].to_numpy().astype(np.int64) << 32 | runs["start"].to_numpy()
        )
        duplicates = (
            suffixes[is_duplicate]
            + (source_positions - texts.offsets[:-1])[run_indices[is_duplicate]]
        )
        starts, counts = _find_consecutive_runs(np.sort(duplicates))
        return starts >> 32, starts & 0xFFFFFFFF, counts

    def _covered_spans(
        self, texts: TextBuffer, matches: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge duplicate windows into maximal spans within each text and return their starts and ends."""
        confirmed = matches.filter(matches["leader"].is_null())
        followers = matches.filter(matches["leader"].is_valid())
        is_duplicate = np.zeros(len(texts.data) + 1, bool)
        is_duplicate[
            concat_ranges(confirmed["start"].to_numpy(), confirmed["count"].to_numpy())
        ] = True
        is_duplicate[followers["start"].to_numpy()] = is_duplicate[
            followers["leader"].to_numpy()
        ]
        continues_run = is_duplicate & np.roll(is_duplicate, 1)
        continues_run[texts.offsets] = False
        starts = np.flatnonzero(is_duplicate & ~continues_run)
        ends = np.flatnonzero(is_duplicate & ~np.roll(continues_run, -1)) + self.width
        doc_indices = texts.holding(starts)
        if self.whole_characters:
            is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
            is_continuation_byte[texts.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation_byte[starts]
                ends = ends + is_continuation_byte[ends]
        is_span_start = run_start_mask(doc_indices) | (starts > np.roll(ends, 1))
        return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive values in ascending `positions`."""
    run_starts = np.flatnonzero(run_start_mask(positions - np.arange(len(positions))))
    return positions[run_starts], np.diff(run_starts, append=len(positions))
