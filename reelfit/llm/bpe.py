"""BPE encoding via a lookup table of distinct words, and decoding via a table of token pieces.

Spark splits the texts into words, each distinct word is tokenized once, and the token ids are
joined back and ordered by word position. The most frequent short words are broadcast. Only the
remaining words are shuffled, and their ids replace placeholders in the partially encoded document.
A long word that is also a hot key, such as a footer URL, is salted in proportion to its count.

Both broadcast tables are joined to the elements of each document's array in Arrow. Exploding to a
Spark row per word and per token and then re-aggregating would take three times as long overall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from reelfit.functions.literals import create_literal_df
from reelfit.llm.batches import (
    TOKEN_ID_DTYPE,
    get_offsets,
    slice_batches,
    pack,
    get_values_and_offsets,
)
from reelfit.llm.corpus import row_key, stored, text_or_empty
from reelfit.llm.tokenization import CachingEncoder, JsonModel, Tokenizer
from reelfit.operators.lookup import KeySample, get_shuffle_partitions
from reelfit.storage.scratch import frees_scratch

# Limits on the broadcast table: number of words, and length of each word in bytes.
MAX_BROADCAST_WORDS = 500_000
_MAX_BROADCAST_WORD_LENGTH = 32

# A shuffled word gets one salt per 1/_SALTS_PER_PARTITION of a partition that its rows would fill.
_SALTS_PER_PARTITION = 8
_MIN_WORDS_PER_SALT = 1000

_ELEMENTS_PER_JOIN = 1 << 20

# Byte-level BPE maps these bytes to their own code points, and the rest sequentially from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Tokenize documents, returning each row's ``doc_id`` and packed token ``ids``.

    The ids match the ``tokenizers`` library's output without added special tokens. Null or empty
    text yields no ids. ``max_broadcast_words`` affects only the join strategy, never the result.
    """
    encoder = _get_json_encoder(tokenizer)
    split_df = docs.select(row_key(), _split(encoder).alias("words"))
    words_df = split_df.select(
        "row_key", F.posexplode_outer("words").alias("position", "word")
    )
    word_table = stored(build_word_table(words_df, tokenizer))
    is_frequent = _is_frequent(word_table, max_broadcast_words)
    frequent_df = word_table.filter(is_frequent).select("word", "ids")

    rare_words_df = words_df.join(F.broadcast(frequent_df), "word", "left_anti")
    rare_ids_df = _collect_ordered_ids(rare_words_df, word_table.filter(~is_frequent))
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
        frequent_df.toArrow().combine_chunks()
    )
    partial_ids_df = split_df.mapInArrow(
        partial(
            _encode_frequent_words, frequent=frequent_broadcast, dtype=encoder.dtype
        ),
        StructType([split_df.schema["row_key"]]).add("outline", BinaryType()),
    )
    # Only duplicate rows share a join key, and Spark splits any skewed partition they cause.
    joined_df = partial_ids_df.join(rare_ids_df.hint("merge"), "row_key", "left")
    return joined_df.select("row_key.doc_id", "outline", "fillings").mapInArrow(
        partial(_fill_rare_word_ids, dtype=encoder.dtype), "doc_id bigint, ids binary"
    )


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the packed ``ids`` column with the decoded ``text``, including special tokens.

    Null or empty ids decode to an empty string, and out-of-vocabulary ids are skipped. An existing
    ``text`` column is replaced, and all other columns are preserved.
    """
    piece_table, separator = build_piece_table(
        _get_json_encoder(tokenizer).model.tokenizer
    )
    pieces_broadcast = encoded_df.sparkSession.sparkContext.broadcast(piece_table)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            ids, offsets = get_values_and_offsets(batch["ids"], TOKEN_ID_DTYPE)
            texts = _lookup_and_concat(
                pa.array(ids), offsets, pieces_broadcast.value, missing=b""
            )
            yield batch.drop_columns("ids").append_column("text", texts)

    input_df = encoded_df.drop("text").withColumn("ids", F.coalesce("ids", F.lit(b"")))
    decoded_df = input_df.mapInArrow(
        decode_batches, StructType([*input_df.drop("ids").schema]).add("text", "binary")
    )
    text = F.substr("text", F.lit(len(separator) + 1)).cast("string")
    return decoded_df.withColumn("text", F.make_valid_utf8(text))


def build_word_table(words: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and token ``ids`` in the encoder's dtype."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "ids", tokenizer.encoder().encode_each(batch["word"])
            )

    return (
        words.groupBy("word")
        .count()
        .mapInArrow(encode_batches, "word string, count bigint, ids binary")
    )


def salted_join_words(words: DataFrame, table: DataFrame) -> DataFrame:
    """Shuffle-join word occurrences to their ``build_word_table`` rows, salting hot keys.

    The counts are exact, so no sampling is needed. Hot words are identified by hash because words
    can be arbitrarily long. There are fewer than ``_SALTS_PER_PARTITION`` per shuffle partition.
    """
    spark = table.sparkSession
    word_hash = F.xxhash64("word")
    n_words = table.agg(F.sum("count")).first()[0] or 0
    words_per_salt = n_words / (_SALTS_PER_PARTITION * get_shuffle_partitions(spark))
    n_salts = F.ceil(F.col("count") / max(words_per_salt, _MIN_WORDS_PER_SALT))
    hot_groups = table.filter(n_salts > 1).groupBy(word_hash.alias("hot_key"))
    salt_counts = [
        row.asDict()
        for row in hot_groups.agg(F.max(n_salts).alias("n_salts")).collect()
    ]
    if not salt_counts:
        return words.join(table.hint("merge"), "word")
    hot_keys = KeySample(
        "hash", 0, create_literal_df(spark, salt_counts, "hot_key bigint, n_salts int")
    )
    salted_df = hot_keys.salt(words.withColumn("hash", word_hash)).drop("hash")
    replicated_df = hot_keys.replicate(table.withColumn("hash", word_hash)).drop("hash")
    return salted_df.join(replicated_df.hint("merge"), ["word", "salt"]).drop("salt")


def build_piece_table(tokenizer: tokenizers.Tokenizer) -> tuple[pa.Table, bytes]:
    """Return a lookup table from token id to decoded bytes, and the separator prefixed to each."""
    tokens, ids = zip(*tokenizer.get_vocab().items())
    if tokenizer.decoder is None:
        separator = b" "
        pieces = [b" " + token.encode() for token in tokens]
    elif isinstance(tokenizer.decoder, tokenizers.decoders.ByteLevel):
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(unprintable)}
        separator = b""
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in tokens
        ]
    else:
        raise ValueError(
            "only tokenizers with a byte-level decoder, or none, decode by pieces"
        )
    return pa.table({"id": np.array(ids, TOKEN_ID_DTYPE), "piece": pieces}), separator


def _get_json_encoder(tokenizer: Tokenizer) -> CachingEncoder:
    if tokenizer.kind is not JsonModel or " " not in tokenizer.encoder().word_openers:
        raise ValueError(
            "a word table needs a .json tokenizer whose tokens don't span words"
        )
    return tokenizer.encoder()


def _split(encoder: CachingEncoder) -> Column:
    """Split the text into words, preserving whitespace unless the tokenizer would discard it."""
    spaced_ids, first_ids, second_ids = encoder.model.encode([" a \n b\n", "a", "b"])
    if spaced_ids == first_ids + second_ids:
        return F.split(F.replace(text_or_empty(), F.lit("\n"), F.lit(" ")), " ")
    return F.split(text_or_empty(), r"(?U)(?= )(?<=\S)")


def _is_frequent(table: DataFrame, max_words: int) -> Column:
    """Return a predicate that selects up to ``max_words`` of the most frequent short words."""
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    # Counts within 10% may share a log-scale bucket, so there are only hundreds of buckets.
    bucket = F.floor(8 * F.log2("count"))
    n_words = 0
    for bucket_id, bucket_size in sorted(
        table.filter(is_short).groupBy(bucket).count().collect(), reverse=True
    ):
        n_words += bucket_size
        if n_words > max_words:
            return is_short & (bucket > bucket_id)
    return is_short


@frees_scratch
def _collect_ordered_ids(words: DataFrame, table: DataFrame) -> DataFrame:
    """Aggregate the words' token ids per ``row_key`` into ``fillings``, ordered by position."""
    joined_df = stored(
        salted_join_words(words, table).select("row_key", "position", "ids")
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    return stored(joined_df.groupBy("row_key").agg(ordered_ids.alias("fillings")))


def _lookup_and_concat(
    keys: pa.Array, offsets: np.ndarray, table: pa.Table, missing: bytes
) -> pa.Array:
    """Left-join ``keys`` to a (key, bytes) table and concatenate the values between ``offsets``."""
    match_indices = pc.index_in(keys, value_set=table.column(0).combine_chunks())
    values = pa.concat_arrays(
        [*table.column(1).cast(pa.binary()).chunks, pa.array([missing])]
    )
    flat_bytes, value_offsets = get_values_and_offsets(
        values.take(match_indices.fill_null(len(table)))
    )
    return pack(flat_bytes, value_offsets[offsets])


def _encode_frequent_words(
    batches: Iterable[pa.RecordBatch], frequent: Broadcast, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Encode each text's frequent words, using the ``dtype`` maximum as a placeholder for the rest.

    The ids are compressed before the shuffle because Spark's own codec compresses them poorly.
    """
    compress = zstandard.ZstdCompressor().compress
    placeholder = b"\xff" * dtype.itemsize
    for batch in slice_batches(batches, "words", _ELEMENTS_PER_JOIN):
        words = batch["words"]
        partial_ids = _lookup_and_concat(
            words.flatten(), get_offsets(words), frequent.value, placeholder
        )
        compressed = pa.array(map(compress, partial_ids.to_pylist()), pa.binary())
        yield pa.record_batch({"row_key": batch["row_key"], "outline": compressed})


def _fill_rare_word_ids(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    placeholder = np.iinfo(dtype).max
    for batch in slice_batches(batches, "outline", _ELEMENTS_PER_JOIN):
        decompressed = pa.array(
            map(decompress, batch["outline"].to_pylist()), pa.binary()
        )
        partial_ids, offsets = get_values_and_offsets(decompressed, dtype)
        rare_ids, rare_offsets = get_values_and_offsets(
            batch["fillings"].flatten(), dtype
        )
        repeat_counts = np.ones(len(partial_ids), np.int64)
        repeat_counts[partial_ids == placeholder] = np.diff(rare_offsets)
        ids = np.repeat(partial_ids, repeat_counts).astype(TOKEN_ID_DTYPE)
        ids[ids == placeholder] = rare_ids
        output_offsets = np.concatenate([[0], np.cumsum(repeat_counts)])[offsets]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": pack(ids, output_offsets)}
        )
