"""Corpus processing jobs. Each job applies one operator to a full table in a data directory.

When an operator's output is large, the job returns checksums instead, so results can be compared
across runs or against another tool. Tokenizer files are loaded from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.literals import create_small_df
from reelfit.llm.batches import TOKEN_ID_DTYPE
from reelfit.llm.bpe import decode_documents, encode_documents
from reelfit.llm.chat import audit_windows, format_conversations
from reelfit.llm.collocations import find_collocations
from reelfit.llm.corpus import read_corpus, stored
from reelfit.llm.exact_dedup import find_exact_duplicates
from reelfit.llm.merge_counts import MergeTable
from reelfit.llm.minhash import MinHash
from reelfit.llm.near_dedup import find_near_copies
from reelfit.llm.packing import pack_documents
from reelfit.llm.quality import judge_quality
from reelfit.llm.secret_examples import generate_synthetic_findings
from reelfit.llm.secret_scan import SecretForest, scan_secrets
from reelfit.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    load_sentencepiece_tokenizer,
)
from reelfit.llm.spelling import group_spellings, extract_word_occurrences
from reelfit.llm.token_counts import count_tokens
from reelfit.llm.token_shards import read_token_shards, write_token_shards
from reelfit.llm.tokenization import Tokenizer
from reelfit.llm.toxicity import (
    ConfusionMatrix,
    ToxicitySettings,
    cross_validate,
    fit_toxicity,
    labelled_texts,
)
from reelfit.storage.scratch import frees_scratch, generate_scratch_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

# End-of-document token IDs for token shards and packed sequences.
SHARD_END_ID, PACKING_END_ID = 0, 2

CONTEXT_TOKENS = 4096

TOXICITY_CANDIDATES = tuple(
    ToxicitySettings(**feature_params, penalty=penalty)
    for feature_params in (
        {"min_ratio": 2.0, "min_evidence": 16.0},
        {"min_ratio": 2.0, "min_evidence": 16.0, "uses_clean_ngrams": True},
        {"min_ratio": 2.0, "min_evidence": 8.0},
        {"min_ratio": 8.0, "min_evidence": 8.0},
    )
    for penalty in (0.5, 5.0)
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of the named tokenizer file."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder with {name}"
        )
    return os.path.join(directory, name)


def load_tokenizer(
    spark: SparkSession, name: str, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load a tokenizer by file name."""
    return Tokenizer.load(spark, get_tokenizer_path(name, tokenizer_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and mark one per group to keep."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop("row_key")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag short or repetitive documents, and outliers within each language and source."""
    return judge_quality(read_corpus(spark, data_dir)).drop("row_key")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with BPE, and hash the token IDs and the decoded text."""
    tokenizer = load_tokenizer(spark, WORD_BPE, tokenizer_dir)
    encoded_df = encode_documents(read_corpus(spark, data_dir), tokenizer).select(
        "doc_id",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    decoded_df = decode_documents(encoded_df, tokenizer)
    return decoded_df.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length.

    Runs that share a ``cache_dir`` only encode texts that are not already cached.
    """
    counts_df = count_tokens(
        read_corpus(spark, data_dir),
        load_tokenizer(spark, PIECE_BPE, tokenizer_dir),
        cache_dir or generate_scratch_path(spark, "token-counts"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_shards(
    spark: SparkSession,
    data_dir: str,
    shard_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token shards, then read back and checksum each document."""
    tokenizer = load_tokenizer(spark, BYTE_BPE, tokenizer_dir)
    output_dir = shard_dir or generate_scratch_path(spark, "token-shards")
    write_token_shards(
        read_corpus(spark, data_dir), tokenizer, output_dir, SHARD_END_ID
    )
    return (
        read_token_shards(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def chat_windows(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format every conversation as training windows with loss masks."""
    return build_chat_windows(
        read_corpus(spark, data_dir, "conversations"), tokenizer_dir
    )


def chat_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format each conversation as windows, then reconstruct it from them and hash the result."""
    return audit_windows(chat_windows(spark, data_dir, tokenizer_dir))


def build_chat_windows(
    turns_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format the given turns as in ``chat_windows``, with a 1024-token byte-level BPE limit."""
    merge_table = MergeTable.load(get_tokenizer_path(BYTE_BPE, tokenizer_dir))
    return format_conversations(turns_df, counter=merge_table)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    scores_df = fit_toxicity(_load_training_texts(spark, data_dir)).score(
        read_corpus(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


@frees_scratch
def toxicity_tuning(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[ToxicitySettings] = TOXICITY_CANDIDATES,
) -> DataFrame:
    """Cross-validate classifier hyperparameters on the training split, without held-out labels."""
    train_df = stored(_load_training_texts(spark, data_dir))
    rows = [
        (
            s.min_ratio,
            s.min_evidence,
            s.uses_clean_ngrams,
            s.penalty,
            *cross_validate(train_df, s),
        )
        for s in candidates
    ]
    settings_schema = "min_ratio double, min_evidence double, uses_clean_ngrams boolean, penalty double"
    return create_small_df(
        spark,
        rows,
        f"{settings_schema}, {' bigint, '.join(ConfusionMatrix._fields)} bigint",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% Jaccard similarity of their four-word shingles."""
    clusters_df = find_near_copies(
        read_corpus(spark, data_dir), MinHash(shingle_words=4)
    )
    return clusters_df.withColumn("kept", F.expr("doc_id <=> component_id")).drop(
        "row_key"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 512 to 4096 tokens, and return each piece's position."""
    return build_packed_pieces(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def build_packed_pieces(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the given documents as in ``packed_sequences``, keeping each piece's token IDs."""
    tokenizer = load_tokenizer(docs_df.sparkSession, WORD_BPE, tokenizer_dir)
    pieces_df = pack_documents(docs_df, tokenizer, PACKING_END_ID)
    piece_cols = ["doc_id", "start", "length"]
    return pieces_df.select(
        *piece_cols,
        F.crc32("ids").alias("ids_crc32"),
        *pieces_df.drop(*piece_cols).columns,
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document, and return their locations and the redacted text."""
    forest = SecretForest.fit(generate_synthetic_findings(spark))
    return scan_secrets(read_corpus(spark, data_dir), forest, path="source")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2000 collocations of two to four words per language."""
    return find_collocations(read_corpus(spark, data_dir))


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and hash the IDs and the decoded text."""
    tokenizer = load_sentencepiece_tokenizer(
        spark, get_tokenizer_path(PIECE_BPE, tokenizer_dir)
    )
    encoded_df = encode_pieces(read_corpus(spark, data_dir), tokenizer).withColumns(
        {
            "n_tokens": (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long"),
            "ids_sha256": F.sha2("ids", 256),
        }
    )
    decoded_df = decode_pieces(encoded_df, tokenizer)
    return decoded_df.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to a more frequent spelling at edit distance 1, if one exists."""
    return group_spellings(extract_word_occurrences(read_corpus(spark, data_dir)))


def _load_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    labels_df = read_corpus(spark, folder, "labels").filter(~_is_held_out())
    return labelled_texts(read_corpus(spark, folder), labels_df)


def _is_held_out() -> Column:
    """Return a predicate for a deterministic 20% holdout. Null IDs match neither it nor a label."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
