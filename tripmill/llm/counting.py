"""Exact counts and lookups of 64-bit keys across a corpus.

A corpus has about as many keys as words, too many to shuffle as individual rows. Tasks therefore
pre-aggregate a few million keys at a time and emit one packed row per shard. A key is shuffled at
most once per packed row, regardless of its frequency. Lookup requests and responses are packed too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    run_offsets,
    sum_by_key,
    count_unique,
)
from tripmill.llm.tasks import (
    Columns,
    binary_column,
    map_batches,
    task_count,
    text_blocks,
)

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]

_KEYS_PER_BATCH = 2_000_000
_PAIRS_PER_BATCH = _KEYS_PER_BATCH // 2
_WEIGHTS_PER_SHARD = _KEYS_PER_BATCH // 4


def count_keys(df: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the `count` of each `key` that `extract_keys` produces from the blocks of `df`."""
    n_shards = task_count(df)

    def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _coalesce_arrays(
            extract_keys(block).view(np.int64) for block in text_blocks(batches)
        ):
            keys, counts = count_unique(chunk)
            shard_ids = (mix64(keys.view(np.uint64)) % n_shards).astype(
                np.min_scalar_type(n_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            offsets = run_offsets(shard_ids[order])
            packed = (
                binary_column(column[order], offsets) for column in (keys, counts)
            )
            yield [shard_ids[order[offsets[:-1]]], *packed]

    packed = map_batches(df, pack_counts, "shard int, keys binary, counts binary")
    by_shard = packed.repartition(n_shards, "shard").sortWithinPartitions("shard")
    return map_batches(by_shard, _add_counts, "key bigint, count bigint")


def hash_key_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of keys."""
    combined = (first.view(np.uint64) + 1) * GOLDEN_GAMMA + second.view(np.uint64)
    return mix64(combined).view(np.int64)


def count_pairs(
    df: DataFrame, extract_pairs: KeyExtractor, min_count: int
) -> DataFrame:
    """Count key pairs across all blocks of `df`, keeping those seen at least `min_count` times.

    `extract_pairs` must return two columns of keys. The result has them as `first` and `second`,
    along with their `hash_key_pairs` hash as `key`, and the `count`.
    """
    n_shards = task_count(df)

    def pack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _coalesce_arrays(
            map(extract_pairs, text_blocks(batches)), _PAIRS_PER_BATCH
        ):
            keys, pair_counts = _sum_by_pair(chunk, np.ones(len(chunk), np.int64))
            shard_ids = (keys >> 32) * n_shards >> 32
            offsets = run_offsets(shard_ids)
            yield [
                shard_ids[offsets[:-1]],
                binary_column(pair_counts.ravel(), 3 * offsets),
            ]

    def merge_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packed_rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard_rows in groupby(packed_rows, itemgetter("shard")):
            totals = np.empty((0, 3), np.int64)
            partial_counts = (
                np.frombuffer(row["pairs"], np.int64).reshape(-1, 3)
                for row in shard_rows
            )
            for chunk in _coalesce_arrays(partial_counts, _PAIRS_PER_BATCH):
                totals = np.concatenate([totals, chunk])
                keys, totals = _sum_by_pair(totals[:, :2], totals[:, 2])
            is_frequent = totals[:, 2] >= min_count
            yield [keys[is_frequent], *totals[is_frequent].T]

    packed = map_batches(df, pack_pairs, "shard int, pairs binary")
    by_shard = packed.repartition("shard").sortWithinPartitions("shard")
    return map_batches(
        by_shard,
        merge_pair_counts,
        "key bigint, first bigint, second bigint, count bigint",
    )


def count_buckets(
    df: DataFrame, extract_buckets: KeyExtractor, n_buckets: int
) -> np.ndarray:
    """Return a histogram of the bucket ids in [0, `n_buckets`) across the blocks of `df`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in _coalesce_arrays(map(extract_buckets, text_blocks(batches))):
            counts += np.bincount(chunk, minlength=n_buckets)
        bucket_ids = np.flatnonzero(counts)
        yield [bucket_ids, counts[bucket_ids]]

    partial_counts = map_batches(df, count_partition, "bucket int, count bigint")
    bucket_ids, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(n_buckets, np.int64)
    counts[bucket_ids.to_numpy()] = totals.to_numpy()
    return counts


def sum_weights(key_lists: DataFrame, weights: DataFrame, n_weights: int) -> DataFrame:
    """Sum the weights of all items in `keys` for each unique `row` of `key_lists`.

    `weights` has `n_weights` rows, with a hash key as its first column followed by double columns.
    Rows with no matching keys are omitted. A task holds one shard's weights in memory at a time
    and pre-aggregates the matches for each row before emitting a response.
    """
    n_shards = max(task_count(key_lists), n_weights // _WEIGHTS_PER_SHARD + 1)
    key_col, *weight_cols = weights.columns
    weight_dtype = np.dtype(
        [("id", np.int64), ("values", np.float64, (len(weight_cols),))]
    )
    request_dtype = np.dtype([("id", np.int64), ("row", np.int64)])

    def to_weight_records(batch: pa.RecordBatch) -> np.ndarray:
        values = np.column_stack([batch[name].to_numpy() for name in weight_cols])
        return _make_record_array(weight_dtype, batch[key_col].to_numpy(), values)

    def to_request_records(batch: pa.RecordBatch) -> np.ndarray:
        row_ids = np.repeat(
            batch["row"].to_numpy(), batch["keys"].value_lengths().to_numpy()
        )
        return _make_record_array(
            request_dtype, batch["keys"].flatten().to_numpy(), row_ids
        )

    def pack_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _coalesce_arrays(
            map(to_weight_records, batches), _WEIGHTS_PER_SHARD
        ):
            shard_ids, packed = _pack_by_shard(chunk, n_shards)
            yield [shard_ids, pa.nulls(len(shard_ids)), packed]

    def pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _coalesce_arrays(
            map(to_request_records, batches), _PAIRS_PER_BATCH
        ):
            shard_ids, packed = _pack_by_shard(chunk, n_shards)
            yield [shard_ids, np.full(len(shard_ids), chunk["row"][0]), packed]

    def sum_packed_weights(packed_rows: Iterable[dict]) -> np.ndarray:
        records = np.frombuffer(
            b"".join(row["packed"] for row in packed_rows), weight_dtype
        )
        return _make_record_array(
            weight_dtype, *sum_by_key(records["id"], records["values"])
        )

    def look_up_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packed_rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard_rows in groupby(packed_rows, itemgetter("shard")):
            key_index = None
            # A shard's weights have a null sender, so they sort before its requests.
            for sender, sender_rows in groupby(shard_rows, itemgetter("sender")):
                if sender is None:
                    lookup_table = sum_packed_weights(sender_rows)
                    key_index = pd.Index(lookup_table["id"].copy())
                elif key_index is not None:
                    requests = np.frombuffer(
                        b"".join(row["packed"] for row in sender_rows), request_dtype
                    )
                    positions = key_index.get_indexer(requests["id"])
                    is_match = positions >= 0
                    sums = sum_by_key(
                        requests["row"][is_match],
                        lookup_table["values"][positions[is_match]],
                    )
                    yield [
                        [sender],
                        [_make_record_array(weight_dtype, *sums).tobytes()],
                    ]

    def merge_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packed_rows = (row for batch in batches for row in batch.to_pylist())
        for _, sender_rows in groupby(packed_rows, itemgetter("sender")):
            totals = sum_packed_weights(sender_rows)
            yield [totals["id"], *totals["values"].T]

    schema = "shard int, sender bigint, packed binary"
    packed = map_batches(weights, pack_weights, schema)
    packed = packed.union(map_batches(key_lists, pack_requests, schema))
    by_shard = packed.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "sender"
    )
    responses = map_batches(by_shard, look_up_weights, "sender bigint, packed binary")
    by_sender = responses.repartition(n_shards, "sender").sortWithinPartitions("sender")
    sums_schema = ", ".join(f"{name} double" for name in weight_cols)
    return map_batches(by_sender, merge_responses, f"row bigint, {sums_schema}")


def _make_record_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _pack_by_shard(records: np.ndarray, n_shards: int) -> tuple[np.ndarray, pa.Array]:
    """Partition records by `id` and return each non-empty shard's id and packed records."""
    shard_ids = (records["id"] % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])
    return shard_ids[order[offsets[:-1]]], binary_column(records.take(order), offsets)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Sum the packed partial counts by key, one shard at a time."""
    packed_rows = (row for batch in batches for row in batch.to_pylist())
    for _, shard_rows in groupby(packed_rows, itemgetter("shard")):
        totals = np.empty((0, 2), np.int64)
        for chunk in _coalesce_arrays(map(_unpack_counts, shard_rows)):
            totals = np.column_stack(sum_by_key(*np.concatenate([totals, chunk]).T))
        yield list(totals.T)


def _unpack_counts(row: dict) -> np.ndarray:
    return np.column_stack(
        [np.frombuffer(row[name], np.int64) for name in ("keys", "counts")]
    )


def _sum_by_pair(
    pairs: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the distinct pairs, and each pair with its total count."""
    keys = hash_key_pairs(*pairs.T)
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    first_indices = order[starts]
    return keys[first_indices], np.column_stack(
        [pairs[first_indices], np.add.reduceat(counts[order], starts)]
    )


def _coalesce_arrays(
    arrays: Iterable[np.ndarray], target_size: int = _KEYS_PER_BATCH
) -> Iterator[np.ndarray]:
    """Concatenate small arrays into chunks large enough to sort efficiently."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= target_size:
            chunk = np.concatenate(buffer)
            buffer = []
            size = 0
            yield chunk
    if size:
        yield np.concatenate(buffer)
