"""Secret detection and redaction: regexes find candidates and a random forest drops false positives.

The forest is trained with MLlib on labelled findings and then embedded in the query as a literal,
so a scan is a single projection of built-in expressions, with no shuffle and no Python UDFs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from typing import Any

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.literals import typed_literal
from reelfit.llm.corpus import doc_id, stored, text_or_empty
from reelfit.llm.expressions import let, prefix_sums
from reelfit.llm.secret_candidates import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    candidate_features,
)
from reelfit.storage.scratch import scratch_space

REDACTION_PLACEHOLDER = "[REDACTED]"

_NODE_SCHEMA = "struct<feature: int, threshold: double, left: int, right: int, probability: double>"


@dataclass(frozen=True)
class SecretForest:
    """A JSON-serializable random forest.

    Each tree is a list of nodes with the root first. Leaf nodes have negative child indices.
    """

    trees: list[list[dict[str, Any]]]
    depth: int

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        n_trees: int = 40,
        depth: int = 12,
        max_findings: int = 200_000,
    ) -> SecretForest:
        """Train on rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

        Rows with a null value or label are dropped; other nulls are treated as empty strings.
        Larger inputs are downsampled by hash to ``max_findings`` rows. Raises ``ValueError`` unless
        both classes are present.
        """
        text_cols = [
            F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
        ]
        labelled_df = findings.filter("value IS NOT NULL AND is_secret IS NOT NULL")
        sample_df = labelled_df.orderBy(F.xxhash64(*text_cols), "is_secret").limit(
            max_findings
        )
        estimator = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=0)
        with scratch_space(findings.sparkSession) as scratch_dir:
            train_df = stored(
                sample_df.select(
                    array_to_vector(candidate_features(*text_cols)).alias("features"),
                    F.col("is_secret").cast("boolean").cast("double").alias("label"),
                )
            )
            if train_df.agg(F.max("label") - F.min("label")).first()[0] != 1:
                raise ValueError("training needs both secrets and false positives")
            # MLlib samples per partition, so one partition keeps training reproducible on any cluster.
            estimator.fit(train_df.coalesce(1)).save(f"{scratch_dir}/forest")
            return cls(
                _parse_mllib_trees(
                    findings.sparkSession.read.parquet(f"{scratch_dir}/forest/data")
                ),
                depth,
            )

    def probability(self, features: Column) -> Column:
        """Return the probability of a secret, averaged over the leaf reached in each tree."""

        def predict_tree(vector: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = vector[node["feature"]] <= node["threshold"]
                child = F.when(goes_left, node["left"]).otherwise(node["right"])
                return F.when(node["left"] < 0, node).otherwise(tree[child])

            levels = F.array_repeat(F.lit(0), self.depth)
            return F.aggregate(levels, tree[0], descend)["probability"]

        def sum_predictions(vector: Column) -> Column:
            trees = typed_literal(self.trees, f"array<array<{_NODE_SCHEMA}>>")
            return F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(vector, tree)
            )

        return let(features, sum_predictions) / len(self.trees)


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, ``n_secrets``, ``secrets`` and ``redacted_text`` per row.

    ``secrets`` lists the ``start`` (0-based), ``length`` and ``score`` of each candidate scoring at
    least ``threshold``, with positions in code points. It never contains the secret values. ``path``
    names the column with each document's source path. Null paths and texts are treated as empty,
    and long texts are not truncated. Returns one row per input row, so empty input gives no rows.
    """
    scan_result = _scan_text(forest, path, threshold)
    return docs.select(doc_id(), F.inline(F.array(scan_result)))


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` with a placeholder, preserving all rows, columns and nulls."""
    redacted_text = _scan_text(forest, path, threshold)["redacted_text"]
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted_text))


def _scan_text(forest: SecretForest, path: str | None, threshold: float) -> Column:
    """Build the scan result struct by splitting the text into n candidates and n + 1 gaps."""
    text = text_or_empty()
    source_path = (
        F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    )

    def classify_candidates(candidates: Column, gaps: Column) -> Column:
        def score_candidate(value: Column, i: Column) -> Column:
            before = F.right(
                F.concat_ws("", F.get(candidates, i - 1), gaps[i]), F.lit(CONTEXT_CHARS)
            )
            after = F.left(gaps[i + 1], F.lit(CONTEXT_CHARS))
            return forest.probability(
                candidate_features(value, before, after, source_path)
            )

        return let(
            F.transform(candidates, score_candidate),
            lambda scores: build_result(candidates, gaps, scores),
        )

    def build_result(candidates: Column, gaps: Column, scores: Column) -> Column:
        def build_finding(end: Column, i: Column) -> Column:
            length = F.length(candidates[i]).alias("length")
            score = scores[i].alias("score")
            return F.struct((end - length).alias("start"), length, score)

        def redact_segment(value: Column, i: Column) -> Column:
            replacement = F.when(
                scores[i] >= threshold, REDACTION_PLACEHOLDER
            ).otherwise(value)
            return F.concat(replacement, gaps[i + 1])

        segment_lengths = F.transform(
            candidates, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        findings = F.transform(prefix_sums(segment_lengths), build_finding)
        secrets = F.filter(findings, lambda finding: finding["score"] >= threshold)
        return F.struct(
            F.size(candidates).cast("long").alias("n_candidates"),
            F.size(secrets).cast("long").alias("n_secrets"),
            secrets.alias("secrets"),
            F.concat(
                gaps[0], F.array_join(F.transform(candidates, redact_segment), "")
            ).alias("redacted_text"),
        )

    def split_and_classify(candidates: Column) -> Column:
        gaps_expr = F.when(
            F.size(candidates) > 0, F.split(text, CANDIDATE_PATTERN)
        ).otherwise(F.array(text))
        return let(gaps_expr, lambda gaps: classify_candidates(candidates, gaps))

    return let(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), split_and_classify
    )


def _parse_mllib_trees(model_df: DataFrame) -> list[list[dict[str, Any]]]:
    """Parse a saved MLlib forest into one node list per tree. Node ids start at 0 in each tree."""
    node = F.expr("""named_struct(
            'feature', split.featureIndex, 'threshold', get(split.leftCategoriesOrThreshold, 0),
            'left', leftChild, 'right', rightChild,
            'probability', impurityStats[1] / (impurityStats[0] + impurityStats[1]))""")
    nodes_df = model_df.select("treeID", "nodeData.*").select(
        "treeID", "id", node.alias("node")
    )
    rows = sorted(nodes_df.collect(), key=lambda row: (row.treeID, row.id))
    trees = groupby(rows, lambda row: row.treeID)
    return [[row.node.asDict() for row in tree] for _, tree in trees]
