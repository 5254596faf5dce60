"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output documents, and the data directory. All
but the last return documents with the input schema. Every result is checkpointed to Parquet and
read back, so completed stages are not recomputed after an executor loss or an interrupted run.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

No stage truncates long texts, and all accept extra columns with any name. Given empty input, each
stage returns an empty DataFrame with its usual schema.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.corpus import read_corpus
from reelfit.llm.exact_dedup import drop_exact_duplicates
from reelfit.llm.jobs import build_packed_pieces
from reelfit.llm.near_dedup import drop_near_duplicates
from reelfit.llm.quality import drop_low_quality
from reelfit.llm.secret_examples import generate_synthetic_findings
from reelfit.llm.secret_scan import SecretForest, redact_secrets
from reelfit.session import build_session
from reelfit.sources.tables import table_path
from reelfit.storage.scratch import generate_scratch_path, scratch_space
from reelfit.storage.stages import StageCache


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short documents, repetitive documents, and outliers per language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows
    all count toward the statistics and are kept or dropped together.
    """
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical ignoring whitespace.

    Keeps the longest document, breaking ties by smallest id. Null text is treated as empty, and
    duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates sharing 80% of their five-word shingles.

    Keeps the smallest id (nulls last), and duplicate rows are reduced to one. Texts that are null
    or contain no words never match and are all kept.
    """
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. No rows are dropped.

    Requires a nullable ``source`` column, which is used as the document path. Null text stays
    null, and duplicate rows are redacted identically.
    """
    redacted_df = redact_secrets(
        docs, SecretForest.fit(generate_synthetic_findings(spark)), path="source"
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, returning one row per piece with its token ids.

    Null or empty text yields only the EOS token, long text is split into several pieces, and
    duplicate rows are all packed. Equal-length documents are ordered deterministically by content.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory.

    Each stage saves its ``rows`` as a bundle under ``output_dir``, which defaults to a new path in
    the shared scratch directory. A rerun with the same documents and output directory resumes after
    the last saved stage.
    """
    checkpoint_dir = output_dir or generate_scratch_path(spark, "corpus")
    stage_cache = StageCache.reading(
        spark, checkpoint_dir, [table_path(sf_dir, "documents")]
    )
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = stage_cache.run(
                name, partial(_run_single_output_stage, stage, spark, docs, sf_dir)
            )["rows"]
    return docs


def _run_single_output_stage(
    stage: Callable[..., DataFrame], *arguments: object
) -> dict[str, DataFrame]:
    return {"rows": stage(*arguments)}


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "sf_dir", metavar="data_dir", help="folder that holds documents.parquet"
    )
    parser.add_argument("output_dir", help="where to save each stage's result")
    options = vars(parser.parse_args())
    run(build_session(), **options)
