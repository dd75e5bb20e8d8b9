"""Run numpy code on the executors, over batches of bounded size."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import searchlens
from searchlens.llm.ragged import lengths_to_offsets
from searchlens.sources import files
from searchlens.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 20_000

_shipped_to = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_to:
            return
        package_dir = Path(searchlens.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = create_scratch_folder(spark, "code")
        zip_name = f"{folder.rpartition('/')[2]}.zip"
        files.create_file(spark, folder, zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(
            files.qualify_path(spark, files.join(folder, zip_name))
        )
        _shipped_to.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after shipping this package to the executors, so that ``func`` can use it."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_text_blocks(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into blocks of at most ``BLOCK_BYTES`` of ``text``. An oversized text gets its own block."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right"))
                - 1
                - start
            )
            n_rows = min(max(rows_within_limit, 1), BLOCK_ROWS)
            yield batch.slice(start, n_rows)
            start += n_rows
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def map_text_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each block of rows in a DataFrame with a ``text`` column."""

    def process_partition(batches: Batches) -> Batches:
        return map(func, split_text_blocks(batches))

    return map_batches(df, process_partition, schema)


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, estimate_bytes: Callable[[dict], int]
) -> Batches:
    """Buffer rows into batches of about ``BLOCK_BYTES``, using ``estimate_bytes`` to size each row."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += estimate_bytes(row)
        if buffered_bytes >= BLOCK_BYTES or len(buffer) >= BLOCK_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of each batch as dictionaries, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from batch.slice(start, 64).to_pylist()
