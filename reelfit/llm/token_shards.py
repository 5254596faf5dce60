"""Store a tokenized corpus as seekable shards that training jobs can read without Spark.

::

    <location>/shard-00000-<attempt>.zst      see ``seekable``
    <location>/_manifest.json

Each task writes one range of document ids. A retried task writes to a new file name, and the
manifest, which is written last, lists only the files of successful attempts. Executors need random
access, so they open the location through PyArrow, using its credentials. Hadoop mounts and URI
schemes are resolved first. Shared disks, HDFS, S3, Google Cloud Storage and Azure storage are
supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.literals import typed_literal, create_literal_df
from reelfit.llm.batches import TOKEN_ID_DTYPE, slice_batches, pack
from reelfit.llm.corpus import doc_id, row_key, text_or_empty
from reelfit.llm.expressions import partition_point
from reelfit.llm.seekable import ShardReader, ShardWriter
from reelfit.llm.tokenization import Tokenizer
from reelfit.storage import files

_MANIFEST_FILE = "_manifest.json"
_SHARD_SCHEMA = (
    "file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
)

# Each read request covers a range of at most 2 ** _REQUEST_BITS document ids.
_REQUEST_BITS = 20


def write_token_shards(
    docs_df: DataFrame, tokenizer: Tokenizer, location: str, end_id: int, level: int = 3
) -> list[dict[str, Any]]:
    """Tokenize the documents, write them as shards to a new directory and return the manifest.

    Documents are sorted by ascending ``doc_id``, nulls last, and each is followed by ``end_id``.
    Rows with duplicate ids are all written, in an order determined by their texts. A null or empty
    text is encoded as just ``end_id``. ``level`` is the compression level. Raises
    ``FileExistsError`` if ``location`` already exists.
    """
    spark = docs_df.sparkSession
    folder = files.to_pyarrow_uri(spark, files.OwnedDirectory(spark, location).path)
    # Salt the sort key with the source partition so duplicate rows can spread over several shards.
    keyed_df = docs_df.select(
        row_key(), text_or_empty(), F.spark_partition_id().alias("source")
    )
    sorted_df = keyed_df.orderBy("row_key", "source").select("row_key.doc_id", "text")
    write_fn = partial(
        _write_shard, tokenizer=tokenizer, folder=folder, end_id=end_id, level=level
    )
    shards = sorted_df.mapInArrow(write_fn, _SHARD_SCHEMA).collect()
    token_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest = [
        {**shard.asDict(), "start": start}
        for shard, start in zip(shards, token_offsets)
    ]
    content = {"tokenizer": tokenizer.version, "end_id": end_id, "shards": manifest}
    files.create_text(
        spark, f"{location}/{_MANIFEST_FILE}", json.dumps(content, indent=1)
    )
    return manifest


def read_token_shards(
    spark: SparkSession, location: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and packed ``ids``.

    If ``doc_ids_df`` is given, only documents in its ``doc_id`` column are fetched and
    decompressed; null and unknown ids match nothing. A corrupt frame fails the read with a
    ``CorruptShardError``.
    """
    shards = json.loads(files.read_text(spark, f"{location}/{_MANIFEST_FILE}"))[
        "shards"
    ]
    if doc_ids_df is None:
        shards_df = create_literal_df(
            spark, shards, "file string, start bigint, wanted array<bigint>"
        )
        requests_df = shards_df.repartition(max(len(shards), 1))
    else:
        requests_df = _build_shard_requests(
            doc_ids_df, [shard for shard in shards if shard["first_id"] is not None]
        )
    return requests_df.mapInArrow(
        partial(_read_shards, folder=files.to_pyarrow_uri(spark, location)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _build_shard_requests(
    doc_ids_df: DataFrame, shards: list[dict[str, Any]]
) -> DataFrame:
    """Group the requested ids by each shard whose id range contains them."""
    ranges = typed_literal(
        shards,
        "array<struct<file string, start bigint, first_id bigint, last_id bigint>>",
    )
    start_index = partition_point(
        ranges, len(shards), lambda shard: shard["last_id"] < F.col("doc_id")
    )
    end_index = partition_point(
        ranges, len(shards), lambda shard: shard["first_id"] <= F.col("doc_id")
    )
    return (
        doc_ids_df.select(doc_id())
        .select(
            "doc_id",
            F.inline(F.slice(ranges, start_index + 1, end_index - start_index)),
        )
        .groupBy("file", "start", F.shiftright("doc_id", _REQUEST_BITS))
        .agg(F.collect_set("doc_id").alias("wanted"))
        .select("file", "start", "wanted")
        .repartition(max(len(shards), 1))
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    folder: str,
    end_id: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches, "text")
    first_batch = next(slices, None)
    if first_batch is None:
        return
    file_name = f"shard-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.zst"
    file_system, path = FileSystem.from_uri(f"{folder}/{file_name}")
    encoder = tokenizer.encoder()
    last_id = None
    n_documents = 0
    n_tokens = 0
    with file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        writer = ShardWriter(stream, encoder.dtype, level)
        for batch in chain([first_batch], slices):
            token_ids, offsets = encoder.encode_ending_in(batch["text"], end_id)
            for document_id, start, end in zip(
                batch["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                writer.add(document_id, token_ids[start:end])
                last_id = last_id if document_id is None else document_id
            n_documents, n_tokens = n_documents + batch.num_rows, n_tokens + len(
                token_ids
            )
        writer.finish()
    shard_stats = {
        "first_id": first_batch["doc_id"][0].as_py(),
        "last_id": last_id,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    columns = {
        column: pa.array([value], pa.int64()) for column, value in shard_stats.items()
    }
    yield pa.record_batch({"file": [file_name], **columns})


def _read_shards(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = FileSystem.from_uri(f"{folder}/{request['file']}")
        with file_system.open_input_file(path) as file:
            reader = ShardReader(file)
            doc_indices = np.arange(reader.n_documents)
            if request["wanted"] is not None:
                doc_indices = np.flatnonzero(np.isin(reader.doc_ids, request["wanted"]))
            null_ids = pa.nulls(reader.n_documents - len(reader.doc_ids), pa.int64())
            doc_ids = pa.concat_arrays([pa.array(reader.doc_ids), null_ids])
            for chunk_indices, documents in reader.read(doc_indices):
                offsets = np.cumsum([0, *map(len, documents)])
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(chunk_indices),
                        "start": request["start"] + reader.starts[chunk_indices],
                        "n_tokens": np.diff(offsets),
                        "ids": pack(
                            np.concatenate(documents).astype(TOKEN_ID_DTYPE), offsets
                        ),
                    }
                )
