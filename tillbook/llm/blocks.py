"""Batched distributed lookups for every word or shingle in a corpus, without shuffling one row per key.

Documents are stored in compressed blocks of a few megabytes. Each block deduplicates its keys and sends
one request per hash range. Each range processes all its requests together, and the responses are joined
back to the blocks. There are as many ranges as blocks, so the size of each stays constant as the corpus grows.

No task sends or receives more than about ``FAN_OUT`` messages. With more blocks than that, requests are
first merged within pools of blocks, as in a tree aggregation. This also prevents a hot key that appears
in every document from skewing its range.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import find_run_starts
from tillbook.runtime import materialize

BLOCK_BYTES = 3 << 20
FAN_OUT = 512

_MESSAGE_TYPE = "block bigint, part bigint, message binary"


class KeyCounts(NamedTuple):
    """Keys and their occurrence counts."""

    values: pa.Array
    counts: np.ndarray


class LookupSpec(NamedTuple):
    """Callbacks that define how an operator extracts, hashes, serializes and resolves lookup keys.

    ``keys_of`` returns a block's keys in ascending order of their 64-bit ``hashes``. ``answer`` takes
    distinct keys with their corpus-wide counts and returns a non-negative integer for each.
    """

    keys_of: Callable[[bytes], KeyCounts]
    hashes: Callable[[pa.Array], np.ndarray]
    pack: Callable[[KeyCounts], bytes]
    unpack: Callable[[bytes], KeyCounts]
    answer: Callable[[KeyCounts], np.ndarray]


def pack_rows(rows: pa.RecordBatch) -> bytes:
    """Serialize a record batch to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by ``pack_rows``."""
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes so that small values compress well."""
    width = max(ceil(int(numbers.max(initial=0)).bit_length() / 8), 1)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Decompress integers written by ``pack_numbers``."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : len(planes)] = planes.T
    return numbers.view("<i8").ravel()


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each block as a dict, converting one row at a time."""
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def unpack_lookup_results(block: dict) -> np.ndarray:
    """Return the lookup result for each of a block's keys, in request order."""
    return np.concatenate(
        [np.empty(0, np.int64), *map(unpack_numbers, block["answers"] or ())]
    )


def _partition_requests(
    batches: Iterator[pa.RecordBatch], lookup: LookupSpec, parts: int
) -> Iterator[pa.RecordBatch]:
    """Partition each request's keys into ``parts`` hash ranges, emitting one message per non-empty range."""
    schema = pa.schema(
        {"block": pa.int64(), "part": pa.int64(), "message": pa.binary()}
    )
    for request in iter_blocks(batches):
        values, counts = lookup.keys_of(request["message"])
        partition_ids = ((lookup.hashes(values) >> 32) * np.uint64(parts)) >> 32
        starts = find_run_starts(partition_ids).tolist()
        messages = [
            lookup.pack(KeyCounts(values[start:end], counts[start:end]))
            for start, end in pairwise([*starts, len(partition_ids)])
        ]
        yield pa.record_batch(
            [
                [request["block"]] * len(starts),
                partition_ids[starts].tolist(),
                messages,
            ],
            schema,
        )


def _merge_request_keys(
    requests: pa.Table, lookup: LookupSpec
) -> tuple[KeyCounts, list[np.ndarray]]:
    """Return the requests' distinct keys with summed counts, and each request's indices into those keys."""
    request_keys = [lookup.unpack(message.as_py()) for message in requests["message"]]
    encoded = pa.concat_arrays(
        [keys.values for keys in request_keys]
    ).dictionary_encode()
    key_indices = encoded.indices.to_numpy()
    counts = np.bincount(
        key_indices, np.concatenate([keys.counts for keys in request_keys])
    ).astype(np.int64)
    return KeyCounts(encoded.dictionary, counts), np.split(
        key_indices, np.cumsum([len(keys.values) for keys in request_keys])[:-1]
    )


def _build_responses(
    requests: pa.Table, results: np.ndarray, key_indices: list[np.ndarray]
) -> pa.Table:
    packed = pa.array(
        (pack_numbers(results[indices]) for indices in key_indices), pa.binary()
    )
    return requests.select(["block", "part"]).append_column("message", packed)


def _relay_requests(
    requests: DataFrame, lookup: LookupSpec, n_pools: int, parts: int
) -> DataFrame:
    """Merge requests within each pool of blocks, resolve them, and scatter the results back to the blocks."""

    def merge_requests(group_key: tuple, pool: pa.Table) -> pa.Table:
        (values, counts), _ = _merge_request_keys(pool.sort_by("block"), lookup)
        order = np.argsort(lookup.hashes(values), kind="stable")
        request = lookup.pack(KeyCounts(values.take(order), counts[order]))
        return pa.table(
            {"block": [group_key[0]], "part": [group_key[1]], "message": [request]}
        )

    def scatter_results(pool: pa.Table, pool_results: pa.Table) -> pa.Table:
        pool = pool.sort_by("block")
        keys, key_indices = _merge_request_keys(pool, lookup)
        order = np.argsort(lookup.hashes(keys.values), kind="stable")
        return _build_responses(
            pool,
            unpack_lookup_results(pool_results.to_pylist()[0])[np.argsort(order)],
            key_indices,
        )

    by_pool = materialize(
        requests.withColumn("pool", F.pmod(F.xxhash64("block"), F.lit(n_pools)))
    ).groupBy("pool", "part")
    results = _resolve_requests(
        by_pool.applyInArrow(merge_requests, _MESSAGE_TYPE),
        lookup._replace(keys_of=lookup.unpack),
        n_pools,
        parts,
    )
    return by_pool.cogroup(results.groupBy("block", "part")).applyInArrow(
        scatter_results, _MESSAGE_TYPE
    )


def _resolve_requests(
    requests: DataFrame, lookup: LookupSpec, n_blocks: int, parts: int
) -> DataFrame:
    """Resolve the requests that ``n_blocks`` blocks make for each of ``parts`` hash ranges."""

    def resolve_partition(messages: pa.Table) -> pa.Table:
        keys, key_indices = _merge_request_keys(messages, lookup)
        return _build_responses(messages, lookup.answer(keys), key_indices)

    fan_out = ceil(n_blocks ** (1 / max(ceil(log(n_blocks, FAN_OUT)), 1)))
    messages = requests.mapInArrow(
        partial(_partition_requests, lookup=lookup, parts=parts * fan_out),
        _MESSAGE_TYPE,
    )
    if fan_out < n_blocks:
        responses = _relay_requests(
            messages, lookup, ceil(n_blocks / fan_out), parts * fan_out
        )
    else:
        responses = messages.groupBy("part").applyInArrow(
            resolve_partition, _MESSAGE_TYPE
        )
    sorted_responses = F.sort_array(F.collect_list(F.struct("part", "message")))[
        "message"
    ]
    parent_partition = F.floor(F.col("part") / fan_out).alias("part")
    return materialize(
        responses.groupBy("block", parent_partition).agg(
            sorted_responses.alias("answers")
        )
    )


def materialize_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Assign block IDs and materialize them so they are stable across task retries. Return the blocks and count."""
    materialized = materialize(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )
    return materialized, materialized.count()


def with_lookup_results(
    blocks: DataFrame, count: int, column: str, lookup: LookupSpec
) -> DataFrame:
    """Look up the keys in ``column`` for each of ``count`` materialized blocks and add the results as ``answers``."""
    results = _resolve_requests(
        blocks.select("block", F.col(column).alias("message")), lookup, max(count, 1), 1
    )
    return blocks.join(results.drop("part"), "block", "left")
