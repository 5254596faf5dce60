"""RDD-backed storage for array blocks that tasks read repeatedly.

In a DataFrame, each block would be copied to and from Spark's row format and Arrow on every read.
As an RDD element, it reaches the task as the stored bytes, without those conversions.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice
from threading import Lock

import pyarrow as pa
from pyspark import RDD, SparkContext
from pyspark.sql import DataFrame, SparkSession

from reelfit.storage.scratch import create_scratch_dir

# Enough rows per batch to amortize the per-call overhead of array operations.
_BATCH_ROWS = 1 << 16

_SPLIT_SIZE_SETTING = "mapreduce.input.fileinputformat.split.minsize"
_split_size_lock = Lock()


class StoredBlocks:
    """An RDD saved to a new directory from ``create_scratch_dir``, which truncates its lineage."""

    def __init__(self, spark: SparkSession, blocks_rdd: RDD, prefix: str) -> None:
        if blocks_rdd.getNumPartitions() == 0:
            blocks_rdd = spark.sparkContext.parallelize([], 1)
        self._context = spark.sparkContext
        self.n_parts = blocks_rdd.getNumPartitions()
        self._folder = create_scratch_dir(spark, prefix)
        try:
            blocks_rdd.saveAsPickleFile(f"{self._folder.path}/parts", batchSize=1)
        except BaseException:
            self.close()
            raise

    def read(self, partition_id: int | None = None) -> RDD:
        """Read all blocks with the original partition count, or only the given partition."""
        path_suffix = "" if partition_id is None else f"/part-{partition_id:05d}"
        with _disable_file_splitting(self._context):
            blocks_rdd = self._context.pickleFile(
                f"{self._folder.path}/parts{path_suffix}", 1
            )
            # An RDD caches its partitions on first access, so compute them while splitting is off.
            blocks_rdd.getNumPartitions()
        return blocks_rdd

    def close(self) -> None:
        """Delete the stored files."""
        self._folder.remove()


@dataclass(frozen=True)
class ArrowBatches:
    """A table represented as an RDD of Arrow record batches."""

    spark: SparkSession
    rdd: RDD

    @classmethod
    def of(cls, source: DataFrame | ArrowBatches, names: Sequence[str]) -> ArrowBatches:
        """Select the named columns from a DataFrame or from existing batches."""
        if isinstance(source, ArrowBatches):
            return source.flat_map(lambda batch: [batch.select(list(names))])
        return cls(source.sparkSession, to_block_rdd(source.select(*names), iter))

    @classmethod
    def stored(cls, df: DataFrame, prefix: str) -> ArrowBatches:
        """Materialize a DataFrame for reuse, computing it and converting it to Arrow only once."""

        def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
            batches = iter(batches)
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            for first_batch in batches:
                batch_group = [
                    first_batch,
                    *islice(batches, _BATCH_ROWS // (len(first_batch) + 1)),
                ]
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink, first_batch.schema, options=options
                ) as writer:
                    writer.write_table(
                        pa.Table.from_batches(batch_group).combine_chunks()
                    )
                yield sink.getvalue().to_pybytes()

        stored_blocks = StoredBlocks(
            df.sparkSession, to_block_rdd(df, compress_batches), prefix
        )
        return cls(df.sparkSession, stored_blocks.read().flatMap(pa.ipc.open_stream))

    def flat_map(
        self, func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
    ) -> ArrowBatches:
        """Lazily flat-map ``func`` over the batches, in the worker that consumes the result."""
        return ArrowBatches(self.spark, self.rdd.flatMap(func))


def to_block_rdd(
    df: DataFrame, build_blocks: Callable[[Iterable[pa.RecordBatch]], Iterable]
) -> RDD:
    """Convert a DataFrame to an RDD of blocks by applying ``build_blocks`` to each partition."""

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in build_blocks(batches):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def to_dataframe(spark: SparkSession, tables_rdd: RDD, schema: str) -> DataFrame:
    """Convert an RDD of Arrow tables to a DataFrame."""

    def deserialize_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pickle.loads(block.as_buffer()).to_batches()

    pickled_df = spark.createDataFrame(
        tables_rdd.map(lambda table: (pickle.dumps(table),)), "block binary"
    )
    return pickled_df.mapInArrow(deserialize_blocks, schema)


@contextmanager
def _disable_file_splitting(context: SparkContext) -> Iterator[None]:
    """Prevent Hadoop from splitting the input files of RDDs planned inside the ``with`` block.

    A reader that starts mid-file scans byte by byte for the next record boundary. With records as
    large as these blocks, the scan takes longer than reading them.
    """
    hadoop_conf = context._jsc.hadoopConfiguration()
    with _split_size_lock:
        original_split_size = hadoop_conf.get(_SPLIT_SIZE_SETTING, "0")
        hadoop_conf.set(_SPLIT_SIZE_SETTING, str(1 << 62))
        try:
            yield
        finally:
            hadoop_conf.set(_SPLIT_SIZE_SETTING, original_split_size)
