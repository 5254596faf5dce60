"""Document quality filtering: two fixed rules, followed by per-group outlier detection.

Typical values vary by language and source, so no other thresholds are fixed. Each group gets an
outlier-robust estimate of the mean and covariance of its document statistics, and a document is
rejected if its Mahalanobis distance from that estimate is too large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.llm.corpus import row_key, stored, text_or_empty, exclude_rows
from reelfit.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    with_mahalanobis_distance,
)
from reelfit.llm.text_statistics import text_statistics
from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.storage.scratch import frees_scratch

# The feature vector. Square root and log transforms make the features approximately normal, and the
# smoothing constants in the denominators keep one unusual word from inflating a short text's ratio.
# The final divisor is a deviation that is acceptable even in a group with zero variance.
_FEATURE_EXPRESSIONS = {
    "word_length": "ln((word_chars + 50) / (n_words + 10)) / 0.12D",
    "symbols": "sqrt(n_symbols / (word_chars + 100)) / 0.03D",
    "capitals": "sqrt(n_capitals / (word_chars + 100)) / 0.06D",
    "non_letters": "sqrt(n_non_letters / (word_chars + 100)) / 0.08D",
    "dup_lines": "sqrt(n_dup_lines / (n_lines + 5)) / 0.14D",
    "repeats": "sqrt(n_repeat_words / (n_words + 10)) / 0.14D",
}

_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Criteria for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated windows. The remaining documents are compared
    within groups defined by the ``group_by`` columns. Each group has its own estimate, fitted on
    the ``support`` fraction of its documents. That estimate is shrunk toward the parent group's
    (the grouping without the last column) with a weight of ``prior_documents`` documents, so a
    small source relies on its language, and a small language on the corpus. ``false_alarm_rate``
    is the maximum fraction of a normally distributed group that would be rejected.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    group_by: tuple[str, ...] = ("lang", "source")
    prior_documents: float = 10.0
    support: float = 0.6
    false_alarm_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (0.5 <= self.support < 1 and 0 < self.false_alarm_rate < 1):
            raise ValueError(
                "support must lie in [0.5, 1) and false_alarm_rate in (0, 1)"
            )
        if not self.prior_documents >= 0:
            raise ValueError("prior_documents cannot be negative")


@frees_scratch
def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns ``doc_id``, the base counts, ``base_failed``, ``kept``, ``distance`` and ``row_key``.
    Null and empty texts have no words and fail. A null language or source is treated as a regular
    value, and duplicate rows are all counted. ``distance`` is null if the base rules failed. Long
    texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    doc_stats = stored(
        docs.select(
            row_key(_group_hashes(rules)),
            _group_hashes(rules).alias("groups"),
            F.inline(F.array(text_statistics(text_or_empty()))),
        )
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    features = doc_stats.withColumns(
        {name: F.expr(sql) for name, sql in _FEATURE_EXPRESSIONS.items()}
    )
    estimates = _fit_group_estimates(features.filter(~base_failed), rules)

    with_group_key = features.withColumn("own_group", F.col("groups")[0]).drop("groups")
    with_distance = with_mahalanobis_distance(
        join_lookups(with_group_key, estimates), list(_FEATURE_EXPRESSIONS)
    )
    threshold = chi_square_quantile(
        1 - rules.false_alarm_rate, len(_FEATURE_EXPRESSIONS)
    )
    is_inlier = F.coalesce(F.col("squared_distance") <= threshold, F.lit(True))
    return with_distance.select(
        "row_key.doc_id",
        *_BASE_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & is_inlier).alias("kept"),
        F.when(~base_failed, F.sqrt("squared_distance")).alias("distance"),
        "row_key",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all their original columns."""
    return exclude_rows(
        docs,
        judge_quality(docs, rules).filter("NOT kept"),
        row_key(_group_hashes(rules)),
    )


def _group_hashes(rules: QualityRules) -> Column:
    """Return the hashes of a document's groups, from the most specific to the whole corpus."""
    values = F.array(*(F.col(name).cast("string") for name in rules.group_by)).cast(
        "array<string>"
    )
    prefix_lengths = reversed(range(len(rules.group_by) + 1))
    return F.array(
        *(
            F.xxhash64(F.to_json(F.slice(values, 1, length)))
            for length in prefix_lengths
        )
    )


def _fit_group_estimates(features: DataFrame, rules: QualityRules) -> Lookup:
    """Fit an estimate per ``own_group``: the weighted mean of its own fit and its ancestors' fits."""
    members = features.select(F.explode("groups").alias("group"), *_FEATURE_EXPRESSIONS)
    fits = fit_mcd(members, list(_FEATURE_EXPRESSIONS), rules.support)
    group_sizes = Lookup.stored(
        members.groupBy("group").agg(F.count("*").alias("n")), "group"
    )
    hierarchy = (
        features.select("groups")
        .distinct()
        .selectExpr("groups[0] AS own_group", "posexplode(groups) AS (level, group)")
    )
    levels = join_lookups(stored(hierarchy), fits, group_sizes).groupBy("own_group")
    parameters = fits.table.drop("group").columns
    fits_by_level = F.sort_array(F.collect_list(F.struct("level", "n", *parameters)))

    def build_shrinkage_sql(name: str, level: int = 0) -> str:
        estimate = f"fits[{level}].{name}"
        n = f"fits[{level}].n"
        prior_weight = f"{rules.prior_documents}D"
        if level == len(rules.group_by):
            return estimate
        return f"({n} * {estimate} + {prior_weight} * {build_shrinkage_sql(name, level + 1)}) / ({n} + {prior_weight})"

    shrinkage_exprs = (f"{build_shrinkage_sql(name)} AS {name}" for name in parameters)
    group_estimates = levels.agg(fits_by_level.alias("fits")).selectExpr(
        "own_group", *shrinkage_exprs
    )
    return Lookup.stored(group_estimates, "own_group")
