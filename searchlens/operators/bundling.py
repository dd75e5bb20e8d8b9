"""Aggregate observations per day while keeping the shuffle small, regardless of input order.

A large run is spread over many files, so each task sees only a few days of each series. Partial aggregation then
barely reduces the row count, and every row would be shuffled with its full key. This module instead shuffles bundles
of compressed columns with dictionary-encoded keys: each distinct key is stored once and referenced by index.
Keys are hashed into buckets, and a bundle holds one input chunk's data for one bucket.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from searchlens.session import get_shuffle_partitions
from searchlens.sources.sizes import repartition_by_size, estimate_task_count

DAY = "_day"
KEY_INDEX = "_number"
KEY_TYPES = (StringType, NumericType, BooleanType, DateType, TimestampType)

# Rows buffered per task before the shuffle. After it, a task holds one bucket at a time, of roughly the same size.
CHUNK_ROWS = 1 << 20
_BUCKET_SCALE = 2
_BUCKET = "_lane"

Aggregate = Literal["max", "sum"]
Batches = Iterator[pa.RecordBatch]

# Pickle this module's functions by value, so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def reduce_by(table: pa.Table, keys: Sequence[str], agg_func: Aggregate) -> pa.Table:
    """Group by ``keys`` and aggregate all other columns, preserving their names."""
    measures = [name for name in table.column_names if name not in keys]
    aggregated = table.group_by(keys, use_threads=False).aggregate(
        [(name, agg_func) for name in measures]
    )
    return aggregated.rename_columns({f"{name}_{agg_func}": name for name in measures})


def _factorize_keys(names: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the sorted distinct keys in ``names``, and each input row's index into them."""
    indexed = names.append_column(
        KEY_INDEX, pa.array(np.arange(len(names), dtype=np.int32))
    )
    groups = indexed.group_by(names.column_names, use_threads=False).aggregate(
        [(KEY_INDEX, "list")]
    )
    groups = groups.sort_by([(name, "ascending") for name in names.column_names])
    row_indices = groups[f"{KEY_INDEX}_list"].combine_chunks()
    key_indices = np.empty(len(names), np.int32)
    key_indices[row_indices.flatten().to_numpy()] = pc.list_parent_indices(
        row_indices
    ).to_numpy()
    return groups.select(names.column_names), key_indices


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    # Small integers share the same high bytes, which compress well once BYTE_STREAM_SPLIT stores them contiguously.
    encodings = {
        field.name: "BYTE_STREAM_SPLIT"
        for field in table.schema
        if pa.types.is_integer(field.type)
    }
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        table, sink, compression="zstd", column_encoding=encodings, **write_options
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False)


def _build_bundles(
    chunk: pa.Table, keys: Sequence[str], agg_func: Aggregate
) -> pa.RecordBatch:
    """Aggregate a chunk by key and day, and serialize each bucket's keys and points into one row."""
    unique_keys, key_indices = _factorize_keys(chunk.select([_BUCKET, *keys]))
    points = chunk.drop_columns(unique_keys.column_names).append_column(
        KEY_INDEX, pa.array(key_indices)
    )
    points = reduce_by(points, [KEY_INDEX, DAY], agg_func).sort_by(
        [(KEY_INDEX, "ascending"), (DAY, "ascending")]
    )
    lengths = np.bincount(points[KEY_INDEX].to_numpy())
    buckets, starts = np.unique(unique_keys[_BUCKET].to_numpy(), return_index=True)
    offsets = np.append(starts, len(unique_keys))
    parts = {
        "names": (
            unique_keys.drop_columns(_BUCKET).append_column(
                "_length", pa.array(lengths, pa.int32())
            ),
            offsets,
        ),
        "points": (
            points.drop_columns(KEY_INDEX),
            np.append(0, lengths.cumsum())[offsets],
        ),
    }
    payloads = {
        part: [_serialize_table(table[a:b]) for a, b in pairwise(bounds)]
        for part, (table, bounds) in parts.items()
    }
    return pa.record_batch({_BUCKET: buckets, **payloads})


def _merge_bundles(
    bundles: Iterable[dict], agg_func: Aggregate
) -> tuple[pa.Table, pa.Table]:
    """Merge a bucket's bundles, returning its distinct keys and its points aggregated by key index and day."""
    parts = [
        (_deserialize_table(bundle["names"]), _deserialize_table(bundle["points"]))
        for bundle in bundles
    ]
    all_keys, points = (
        pa.concat_tables(tables).combine_chunks() for tables in zip(*parts)
    )
    unique_keys, key_indices = _factorize_keys(all_keys.drop_columns("_length"))
    points = points.append_column(
        KEY_INDEX, pa.array(np.repeat(key_indices, all_keys["_length"].to_numpy()))
    )
    return unique_keys, reduce_by(points, [KEY_INDEX, DAY], agg_func)


def aggregate_days(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Aggregate,
    finalize: Callable[[pa.Table], pa.Table],
    result_ddl: str,
) -> DataFrame:
    """Group by ``keys`` and ``DAY``, aggregate all other columns, and apply ``finalize`` to the daily results.

    Key columns must be of ``KEY_TYPES`` and may be null. ``finalize`` receives all days for a subset of keys, with
    ``KEY_INDEX`` replacing the key columns. It must return ``KEY_INDEX`` and the columns declared in ``result_ddl``.
    """
    result_schema = StructType.fromDDL(result_ddl)
    num_buckets = estimate_task_count(df, _BUCKET_SCALE) or get_shuffle_partitions(
        df.sparkSession
    )

    def partial_aggregate(batches: Batches) -> Batches:
        for chunk in _coalesce_batches(batches):
            yield _build_bundles(chunk, keys, agg_func)
            pa.default_memory_pool().release_unused()

    def final_aggregate(batches: Batches) -> Batches:
        bundles = (bundle for batch in batches for bundle in batch.to_pylist())
        for _, bucket_bundles in groupby(bundles, lambda bundle: bundle[_BUCKET]):
            unique_keys, points = _merge_bundles(bucket_bundles, agg_func)
            result = finalize(points)
            columns = [
                *unique_keys.take(result[KEY_INDEX]).columns,
                *result.select(result_schema.names).columns,
            ]
            yield from pa.table(columns, [*keys, *result_schema.names]).to_batches(
                10_000
            )
            pa.default_memory_pool().release_unused()

    bucketed = df.withColumn(
        _BUCKET, F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
    )
    bundled = bucketed.mapInArrow(
        partial_aggregate, f"{_BUCKET} int, names binary, points binary"
    )
    return (
        repartition_by_size(bundled, _BUCKET, scale=_BUCKET_SCALE)
        .sortWithinPartitions(_BUCKET)
        .mapInArrow(
            final_aggregate, StructType([*df.select(*keys).schema, *result_schema])
        )
    )
