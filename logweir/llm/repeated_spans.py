"""Substring deduplication with suffix arrays: remove spans that already occur in earlier documents.

A suffix array of the whole corpus does not fit in one task, so text is first partitioned to co-locate duplicates:

1. Each byte window gets an anchor (a minimizer): the minimum hash over its half-length substrings. Identical windows
   have the same anchor, so a window whose anchor appears in no other document is unique.
2. Each shared anchor gets a partition key, ``home``: the position of one of its occurrences, rounded down to a cell.
   Adjacent windows with the same key form a passage. Sorting passages by key co-locates all occurrences of a window.
3. Suffix arrays over the passages make identical windows adjacent, and these are compared byte for byte.
4. A key whose passages do not fit in one batch is split across batches. The earliest occurrences of each window in
   each batch are then deduplicated in a final shuffle, keyed by the window's bytes.

Hashes are used only for partitioning, so collisions affect performance but never the result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from logweir.llm import arrays
from logweir.llm.blocks import BLOCK_BYTES, Blocks, bucket_sorted_hashes
from logweir.llm.scratch import ScratchDir
from logweir.llm.suffix_array import build_suffix_arrays

MIN_BYTES = 50
BATCH_BYTES = 1 << 20
# Target text size per suffix array; each batch contains many arrays.
_ARRAY_BYTES = 4096
_CELL_BYTES = 512
_CELL_BITS = 16
_CELL_MASK = (1 << _CELL_BITS) - 1
_MAX_PASSAGE_WINDOWS = 2048
_HASH_CHUNK_SIZE = 7 * _MAX_PASSAGE_WINDOWS
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove every window of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed_spans`` as ``start`` and ``stop``
    UTF-8 byte offsets, and ``kept_bytes``, which is binary because a span may end mid-character. Windows are matched
    against the original input and never cross document boundaries. Null text is treated as empty. Rows with the same
    id, including duplicate rows, are not deduplicated against each other, and rows with a null id are excluded from
    matching. Other columns are ignored, texts are never truncated, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError(f"a window needs at least one byte, not {min_bytes}")
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    persistent_dir = ScratchDir(spark, "repeated-spans")
    blocks = Blocks.deal(texts, persistent_dir, block_bytes)
    with ScratchDir(spark, "shared-passages") as scratch:
        shared_anchors = scratch.table(_assign_shared_anchors(blocks, min_bytes))
        passages = scratch.table(_passages(blocks, shared_anchors, min_bytes))
        candidates = scratch.table(
            _find_repeated_spans(passages, min_bytes, batch_bytes)
        )
        spans = persistent_dir.table(_resolve_cross_batch_spans(candidates))
    schema = "doc_id bigint, n_bytes bigint, removed_spans array<struct<start bigint, stop bigint>>, kept_bytes binary"
    return blocks.beside(spans).applyInArrow(
        lambda rows, block_spans: _Block(rows).without(block_spans), schema
    )


class _Segments(NamedTuple):
    """Runs of windows with the same anchor (low bits zeroed). Windows are identified by their start offset."""

    anchors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    rows: np.ndarray

    def take(self, selection: np.ndarray) -> "_Segments":
        return _Segments(*(column[selection] for column in self))


class _Block:
    """A block's texts, concatenated in an order that is deterministic across tasks and retries."""

    def __init__(self, rows: pa.Table):
        sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = sorted_rows["doc_id"].combine_chunks()
        self.data, self.offsets = arrays.to_byte_buffers(sorted_rows["text"])

    def segments(self, width: int) -> _Segments:
        anchors = [np.zeros(0, np.uint64)]
        starts = [np.zeros(0, np.int64)]
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = is_boundary[::_MAX_PASSAGE_WINDOWS] = True
        for offset in range(0, len(self.data) - width + 1, _HASH_CHUNK_SIZE):
            minimizers = _compute_minimizers(
                self.data[offset : offset + _HASH_CHUNK_SIZE + width - 1], width
            )
            is_start = is_boundary[offset : offset + len(minimizers)]
            is_start[1:] |= minimizers[1:] != minimizers[:-1]
            starts.append(is_start.nonzero()[0] + offset)
            anchors.append(minimizers[starts[-1] - offset])
        anchors = arrays.mix64(np.concatenate(anchors)) << _CELL_BITS
        starts = np.concatenate(starts)
        rows = self.offsets.searchsorted(starts, "right") - 1
        stops = np.minimum(
            np.append(starts, len(self.data))[1:], self.offsets[rows + 1] - width + 1
        )
        has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        return _Segments(anchors, starts, stops, rows).take(
            (stops > starts) & has_id[rows]
        )

    def without(self, spans: pa.Table) -> pa.Table:
        """Remove the given spans, which may overlap, and return this block's output rows."""
        sorted_spans = spans.sort_by("start")
        starts = sorted_spans["start"].to_numpy()
        max_stops = np.maximum.accumulate(sorted_spans["stop"].to_numpy())
        rows = self.offsets.searchsorted(starts, "right") - 1
        run_starts, n_merged = arrays.find_runs(
            np.cumsum(starts > np.roll(max_stops, 1)), rows
        )
        starts = starts[run_starts]
        stops = max_stops[run_starts + n_merged - 1]
        rows = rows[run_starts]

        boundaries = np.concatenate(
            ([0], np.column_stack((starts, stops)).ravel(), [len(self.data)])
        )
        kept_bytes = self.data[
            (np.arange(len(boundaries) - 1) % 2 == 0).repeat(np.diff(boundaries))
        ]
        n_spans = np.bincount(rows, minlength=len(self.doc_ids))
        removed_before = arrays.lengths_to_offsets(stops - starts)[
            arrays.lengths_to_offsets(n_spans)
        ]
        doc_spans = pa.StructArray.from_arrays(
            [starts - self.offsets[rows], stops - self.offsets[rows]], ["start", "stop"]
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.offsets),
                "removed_spans": arrays.to_list_array(doc_spans, n_spans),
                "kept_bytes": arrays.to_binary_array(
                    kept_bytes, self.offsets - removed_before
                ),
            }
        )


def _compute_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum hash over each window's half-length substrings. Both passes use prefix doubling."""
    half = (width + 1) // 2
    hashes = arrays.sliding_uint64(data)[: len(data) - min(half, 8) + 1] << 8 * max(
        8 - half, 0
    )
    for step in _doubling_steps(8, half):
        hashes *= _GOLDEN_RATIO
        hashes = (hashes[:-step] ^ hashes[:-step] >> 29) + hashes[step:]
    hashes *= _GOLDEN_RATIO
    for step in _doubling_steps(half, width, overlap=half - 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


def _doubling_steps(length: int, target_length: int, overlap: int = 0) -> Iterator[int]:
    while length < target_length:
        yield (step := min(length - overlap, target_length - length))
        length += step


def _assign_shared_anchors(blocks: Blocks, width: int) -> DataFrame:
    """Return each block's anchors that occur in multiple documents, with their partition keys (``homes``)."""
    n_buckets = blocks.count

    def emit_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        segments = _Block(rows).segments(width)
        segments = segments.take(arrays.stable_argsort(segments.anchors))
        run_starts, counts = arrays.find_runs(segments.anchors)
        # Emit each anchor once, or twice if it already occurs in multiple rows of this block.
        emitted = segments.take(
            run_starts.repeat(
                1
                + (segments.rows[run_starts] != segments.rows[run_starts + counts - 1])
            )
        )
        buckets, lengths = bucket_sorted_hashes(emitted.anchors, n_buckets)
        postings = emitted.anchors | (emitted.starts // _CELL_BYTES & _CELL_MASK).view(
            np.uint64
        )
        return pa.table(
            {
                "bucket": buckets,
                "block": pa.repeat(key[0], len(buckets)),
                "places": arrays.pack(postings, lengths),
            }
        )

    def assign_partition_keys(bucket_rows: pa.Table) -> pa.Table:
        bucket_rows = bucket_rows.sort_by("block")
        postings, lengths = arrays.unpack(bucket_rows["places"], np.uint64)
        row_ids = arrays.lengths_to_segment_ids(lengths)
        anchors = postings >> _CELL_BITS << _CELL_BITS
        partition_keys = bucket_rows["block"].to_numpy()[row_ids] << _CELL_BITS | (
            postings & _CELL_MASK
        ).view(np.int64)
        order = arrays.stable_argsort(anchors)
        run_starts, counts = arrays.find_runs(anchors[order])
        partition_keys[order] = partition_keys[order[run_starts]].repeat(counts)
        shared = np.sort(order[(counts > 1).repeat(counts)])
        run_starts, counts = arrays.find_runs(row_ids[shared])
        return pa.table(
            {
                "block": bucket_rows["block"].take(row_ids[shared[run_starts]]),
                "anchors": arrays.pack(anchors[shared], counts),
                "homes": arrays.pack(partition_keys[shared], counts),
            }
        )

    postings_df = blocks.rows.groupBy("block").applyInArrow(
        emit_anchors, "bucket bigint, block bigint, places binary"
    )
    return blocks.by_bucket(postings_df).applyInArrow(
        assign_partition_keys, "block bigint, anchors binary, homes binary"
    )


def _passages(blocks: Blocks, shared_anchors: DataFrame, width: int) -> DataFrame:
    """Extract the passages whose windows have shared anchors, with their ``start`` offset in the block."""

    def extract_passages(key: tuple, rows: pa.Table, assignments: pa.Table) -> pa.Table:
        block = _Block(rows)
        segments = block.segments(width)
        match_indices = arrays.index_in(
            segments.anchors, arrays.unpack(assignments["anchors"], np.uint64)[0]
        )
        shared = segments.take(match_indices >= 0)
        partition_keys = arrays.unpack(assignments["homes"], np.int64)[0][
            match_indices[match_indices >= 0]
        ]
        run_ids = np.cumsum(shared.starts != np.roll(shared.stops, 1))
        run_starts, counts = arrays.find_runs(
            partition_keys, run_ids, shared.rows, shared.starts // _MAX_PASSAGE_WINDOWS
        )
        starts = shared.starts[run_starts]
        stops = shared.stops[run_starts + counts - 1] + width - 1
        data = block.data.tobytes()
        return pa.table(
            {
                "home": partition_keys[run_starts],
                "block": pa.repeat(key[0], len(starts)),
                "start": starts,
                "doc_id": block.doc_ids.take(shared.rows[run_starts]),
                "text": pa.array(
                    [data[start:stop] for start, stop in zip(starts, stops)],
                    pa.binary(),
                ),
            }
        )

    schema = "home bigint, block bigint, start bigint, doc_id bigint, text binary"
    return blocks.beside(shared_anchors).applyInArrow(extract_passages, schema)


def _find_repeated_spans(
    passages: DataFrame, width: int, batch_bytes: int
) -> DataFrame:
    """Return duplicate spans, plus unresolved ones (``window`` is set) that may occur earlier in another batch."""

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bytes(batches, batch_bytes):
            yield from _PassageBatch(batch, width).findings()

    # Range partitioning spreads a skewed key evenly across tasks and keeps each key's passages contiguous.
    sort_cols = ["home", "block", "start"]
    schema = "block bigint, start bigint, stop bigint, doc_id bigint, window binary"
    return (
        passages.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(find_duplicates, schema)
    )


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.Table]:
    parts, size = [], 0
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for part in arrays.slice_by_size(lengths, batch_bytes // 8 + 1):
            parts.append(batch[part])
            size += int(lengths[part].sum())
            if size >= batch_bytes:
                yield pa.Table.from_batches(parts)
                parts, size = [], 0
    if parts:
        yield pa.Table.from_batches(parts)


class _PassageBatch:
    """A batch of passages, sorted by partition key and grouped into the input texts of many suffix arrays."""

    def __init__(self, passages: pa.Table, width: int):
        self._passages, self._width = passages, width
        self._data, self._offsets = arrays.to_byte_buffers(passages["text"])
        self._passage_at = arrays.lengths_to_segment_ids(np.diff(self._offsets))
        self._windows = np.ndarray(
            len(self._data) - width + 1, f"V{width}", self._data, strides=(1,)
        )
        partition_keys = passages["home"].to_numpy()
        self._on_edge = (partition_keys == partition_keys[0]) | (
            partition_keys == partition_keys[-1]
        )
        # Keep each key's passages in a single suffix array unless they exceed its target size.
        run_starts, counts = arrays.find_runs(partition_keys)
        self._in_large_home = (
            self._offsets[run_starts + counts] - self._offsets[run_starts]
            > _ARRAY_BYTES
        ).repeat(counts)
        group_offsets = np.where(
            self._in_large_home,
            self._offsets[:-1],
            self._offsets[run_starts].repeat(counts),
        )
        run_starts, counts = arrays.find_runs(group_offsets // _ARRAY_BYTES)
        self._array_lengths = (
            self._offsets[run_starts + counts] - self._offsets[run_starts]
        )

    def findings(self) -> Iterator[pa.RecordBatch]:
        suffixes = build_suffix_arrays(self._data, self._array_lengths)
        suffixes = suffixes[
            suffixes + self._width <= self._offsets[1:][self._passage_at[suffixes]]
        ]
        passage_ids = self._passage_at[suffixes]
        doc_ids = self._passages["doc_id"].to_numpy()[passage_ids]
        run_starts = self._first_of_equal_neighbours(suffixes)
        min_doc_ids = np.minimum.reduceat(doc_ids, run_starts)
        needs_merge = self._in_large_home[passage_ids[run_starts]]
        min_doc_ids[needs_merge] = self._merged(
            suffixes[run_starts[needs_merge]], min_doc_ids[needs_merge]
        )
        is_duplicate = doc_ids > min_doc_ids.repeat(
            np.diff(run_starts, append=len(suffixes))
        )

        duplicates = np.sort(suffixes[is_duplicate])
        run_starts, counts = arrays.find_runs(
            duplicates - np.arange(len(duplicates)), self._passage_at[duplicates]
        )
        yield self._rows(
            duplicates[run_starts], counts, pa.nulls(len(run_starts), pa.binary())
        )
        unresolved = suffixes[~is_duplicate & self._on_edge[passage_ids]]
        yield self._rows(
            unresolved,
            1,
            arrays.pack(self._windows[unresolved], np.ones(len(unresolved), np.int64)),
        )

    def _first_of_equal_neighbours(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the start of each run of identical windows in sorted suffixes, comparing eight bytes at a time."""
        lanes = arrays.sliding_uint64(self._data) << 8 * max(8 - self._width, 0)
        is_run_start = np.arange(len(suffixes)) == 0
        for offset in (*range(0, self._width - 8, 8), max(self._width - 8, 0)):
            lane = lanes[offset:][suffixes]
            is_run_start[1:] |= lane[1:] != lane[:-1]
        return is_run_start.nonzero()[0]

    def _merged(self, suffixes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Merge sorted windows from several suffix arrays and return each window's minimum ``doc_id`` across them."""
        order = np.argsort(self._windows[suffixes], kind="stable")
        run_starts = self._first_of_equal_neighbours(suffixes[order])
        min_doc_ids = np.empty_like(doc_ids)
        min_doc_ids[order] = np.minimum.reduceat(doc_ids[order], run_starts).repeat(
            np.diff(run_starts, append=len(order))
        )
        return min_doc_ids

    def _rows(
        self, positions: np.ndarray, n_windows: np.ndarray | int, windows: pa.Array
    ) -> pa.RecordBatch:
        passage_ids = self._passage_at[positions]
        block, start, doc_id = (
            self._passages[name].to_numpy()[passage_ids]
            for name in ("block", "start", "doc_id")
        )
        start += positions - self._offsets[passage_ids]
        stop = start + n_windows - 1 + self._width
        return pa.record_batch(
            {
                "block": block,
                "start": start,
                "stop": stop,
                "doc_id": doc_id,
                "window": windows,
            }
        )


def _resolve_cross_batch_spans(candidates: DataFrame) -> DataFrame:
    """Return all spans to remove. A window is unresolved in at most one document per batch, which avoids skew."""
    unresolved = candidates.filter(col("window").isNotNull())
    min_doc_id = F.min("doc_id").over(Window.partitionBy("window"))
    duplicates = (
        unresolved.withColumn("earliest", min_doc_id)
        .filter(col("doc_id") > col("earliest"))
        .drop("earliest")
    )
    return (
        candidates.filter(col("window").isNull())
        .union(duplicates)
        .select("block", "start", "stop")
    )
