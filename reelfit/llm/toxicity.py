"""A linear toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

This is the NB-weighted model of Wang and Manning (2012) with a logistic loss. The ratios are
computed from all labelled texts. Log-scaled counts of the n-grams associated with toxic texts are
multiplied by their ratios, and MLlib fits the weights. Other n-grams are excluded by default, so
that benign padding cannot outweigh an insult. Scores depend only on the text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfit.llm.batches import slice_batches
from reelfit.llm.corpus import doc_id, stored, text_or_empty
from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.storage.scratch import scratch_space

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FIT_PARTITIONS = 4

# In texts much longer than this, any n-gram can occur by chance, so counts are down-weighted.
_TYPICAL_TEXT_CHARS = 3000


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters.

    Lower-cased n-grams of ``ngram_sizes`` code points are hashed into ``hash_bits`` bits. An n-gram
    is selected as a feature if toxic texts are at least ``min_ratio`` times as likely to contain it
    and the G statistic of that difference exceeds ``min_evidence``. With ``uses_clean_ngrams``,
    n-grams that meet the same criteria for clean texts are also selected. The weights are fitted
    with an L2 ``penalty`` on a sample of the labelled texts, capped at roughly ``max_fit_values``
    nonzero feature values.
    """

    ngram_sizes: tuple[int, ...] = (3, 4, 5, 6, 7)
    hash_bits: int = 22
    min_ratio: float = 2.0
    min_evidence: float = 16.0
    uses_clean_ngrams: bool = False
    penalty: float = 5.0
    max_fit_values: int = 8_000_000

    def ngrams(self, text: str) -> np.ndarray:
        """Return the hash of each n-gram of the text, after padding it with a space on each side."""
        code_points = np.frombuffer(
            f" {text.lower()} ".replace("\n", " ").encode("utf-32-le"), "<u4"
        )
        rolling_hash = code_points * _HASH_MULTIPLIER
        hashes = []
        for size in range(1, max(self.ngram_sizes) + 1):
            if size in self.ngram_sizes:
                hashes.append(rolling_hash >> (32 - self.hash_bits))
            rolling_hash = (
                (rolling_hash ^ (rolling_hash >> 15))[:-1] + code_points[size:]
            ) * _HASH_MULTIPLIER
        return np.concatenate(hashes)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted model: hashed ``features`` and their ``weights``, scaled by the log-count ratios."""

    settings: ToxicitySettings
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1, where 0.5 or more is toxic.

        A null or empty text has no features, so its score depends only on the intercept.
        """
        texts_df = docs_df.select(doc_id(), text_or_empty())
        return texts_df.mapInArrow(
            partial(_score_batches, model=self), "doc_id bigint, score double"
        )


class ConfusionMatrix(NamedTuple):
    """Counts of true positives, false negatives, false positives and true negatives, in order."""

    n_caught: int
    n_missed: int
    n_false_alarms: int
    n_left_alone: int


def labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str = "toxic"
) -> DataFrame:
    """Return ``text`` and ``label`` for documents labelled 0 or 1 in ``labels_df[label_col]``.

    An id with conflicting labels is labelled 1.
    """
    labels_by_doc = labels_df.where(F.col(label_col).isin(0, 1)).groupBy(doc_id())
    label_lookup = Lookup.stored(
        labels_by_doc.agg(F.max(F.col(label_col).cast("int")).alias("label")), "doc_id"
    )
    return join_lookups(
        docs_df.select(doc_id(), text_or_empty()), label_lookup, how="inner"
    ).drop("doc_id")


def fit_toxicity(
    examples_df: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on rows of ``text`` and ``label``, ignoring rows whose label is not 0 or 1.

    Rows are deduplicated first. If a class is missing or no n-gram is informative, the model scores
    every text with the smoothed fraction of toxic examples.
    """
    with scratch_space(examples_df.sparkSession):
        valid_df = examples_df.where(F.col("label").isin(0, 1))
        texts_df = stored(
            valid_df.select(text_or_empty(), F.col("label").cast("int")).distinct()
        )
        label_counts = dict(texts_df.groupBy("label").count().collect())
        class_sizes = np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
        features, doc_freqs = _select_informative_ngrams(
            texts_df, class_sizes, settings
        )
        if len(features) == 0:
            prior_odds = (class_sizes[1] + 1) / (class_sizes[0] + 2)
            return ToxicityModel(settings, features, np.zeros(0), math.log(prior_odds))

        smoothed_rates = (doc_freqs + 1) / (class_sizes[:, None] + 2)
        log_ratios = np.log(smoothed_rates[1] / smoothed_rates[0])
        sample_df = _stratified_sample(
            texts_df, class_sizes, doc_freqs.sum(axis=1), settings
        )
        vectors_df = stored(_vectorize_texts(sample_df, settings, features, log_ratios))
        estimator = LogisticRegression(
            regParam=settings.penalty / float(class_sizes.sum()),
            weightCol="weight",
            # Standardizing the features would undo the log-count ratio scaling.
            standardization=False,
            tol=1e-4,
        )
        lr_model = estimator.fit(vectors_df.coalesce(_FIT_PARTITIONS))
    weights = lr_model.coefficients.toArray() * log_ratios
    return ToxicityModel(settings, features, weights, lr_model.intercept)


def cross_validate(
    examples_df: DataFrame, settings: ToxicitySettings, n_folds: int = 3
) -> ConfusionMatrix:
    """Run k-fold cross-validation and return the confusion matrix summed over all folds.

    Folds are assigned by text hash, so duplicates cannot leak between training and test data.
    """
    fold = F.pmod(F.xxhash64(text_or_empty(), F.lit("fold")), F.lit(n_folds))
    counts = Counter()
    for fold_index in range(n_folds):
        model = fit_toxicity(examples_df.where(fold != fold_index), settings)
        scores_df = model.score(
            examples_df.where(fold == fold_index).selectExpr("label AS doc_id", "text")
        )
        confusion_df = scores_df.groupBy("doc_id", F.col("score") >= 0.5).count()
        for label, is_flagged, n in confusion_df.collect():
            counts[label, is_flagged] += n
    return ConfusionMatrix(
        counts[1, True], counts[1, False], counts[0, True], counts[0, False]
    )


def _select_informative_ngrams(
    texts_df: DataFrame, class_sizes: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the selected n-grams and their document frequency per class."""
    if not class_sizes.all():
        return np.zeros(0, np.uint32), np.zeros((2, 0))
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_ngrams, settings=settings),
        "hash int, clean bigint, toxic bigint",
    )
    counts_df = partial_counts_df.groupBy("hash").agg(
        *(F.sum(c).alias(c) for c in ("clean", "toxic"))
    )
    (clean, toxic), (n_clean, n_toxic) = (
        map(F.col, ("clean", "toxic")),
        class_sizes.tolist(),
    )
    unpooled_log_likelihood = _log_likelihood(clean, n_clean) + _log_likelihood(
        toxic, n_toxic
    )
    g_statistic = 2 * (
        unpooled_log_likelihood - _log_likelihood(clean + toxic, n_clean + n_toxic)
    )
    meets_min_ratio = toxic / n_toxic >= settings.min_ratio * clean / n_clean
    if settings.uses_clean_ngrams:
        meets_min_ratio |= clean / n_clean >= settings.min_ratio * toxic / n_toxic
    # Safe to collect: there is at most one row per hash, regardless of the number of texts.
    selected = counts_df.where(
        meets_min_ratio & (g_statistic > settings.min_evidence)
    ).toArrow()
    hashes, *doc_freqs = (
        column.to_numpy() for column in selected.sort_by("hash").columns
    )
    return hashes.astype(np.uint32), np.stack(doc_freqs)


def _log_likelihood(doc_freq: Column, n_texts: int) -> Column:
    """Return the maximized log-likelihood of an n-gram occurring in ``doc_freq`` of ``n_texts``."""
    return sum(
        n * F.log(F.greatest(n, F.lit(1)) / n_texts)
        for n in (doc_freq, n_texts - doc_freq)
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], settings: ToxicitySettings
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros((2, 1 << settings.hash_bits), np.int32)
    for batch in slice_batches(batches, "text"):
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            # NumPy increments a repeated index only once, so this gives document frequencies.
            doc_freqs[label][settings.ngrams(text)] += 1
    seen_hashes = np.flatnonzero(doc_freqs.any(axis=0))
    for hashes in np.array_split(seen_hashes, 1 + len(seen_hashes) // 100_000):
        clean, toxic = doc_freqs[:, hashes].astype(np.int64)
        yield pa.record_batch(
            {"hash": hashes.astype(np.int32), "clean": clean, "toxic": toxic}
        )


def _stratified_sample(
    texts_df: DataFrame,
    class_sizes: np.ndarray,
    n_values: np.ndarray,
    settings: ToxicitySettings,
) -> DataFrame:
    """Sample the training texts, giving each class half of the ``max_fit_values`` budget.

    ``weight`` corrects for the sampling rate and for half of the class imbalance on a log scale.
    """
    fractions = np.minimum(settings.max_fit_values / 2 / np.maximum(n_values, 1), 1.0)
    weights = np.sqrt(class_sizes.max() / class_sizes) / fractions
    fraction, weight = (
        F.lit(values.tolist())[F.col("label")] for values in (fractions, weights)
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    return texts_df.where(uniform_hash < fraction).withColumn("weight", weight)


def _vectorize_texts(
    texts_df: DataFrame,
    settings: ToxicitySettings,
    features: np.ndarray,
    log_ratios: np.ndarray,
) -> DataFrame:
    """Return ``label``, ``weight`` and a sparse ``features`` vector for each text."""
    schema = StructType.fromDDL("label int, weight double").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_features in _featurize_batches(batches, settings, features):
            sparse_rows = [
                {
                    "type": 0,
                    "size": len(features),
                    "indices": indices,
                    "values": counts * log_ratios[indices],
                }
                for indices, counts in batch_features
            ]
            vectors = pa.array(sparse_rows, arrow_schema.field("features").type)
            yield pa.record_batch(
                [batch["label"], batch["weight"], vectors], schema=arrow_schema
            )

    return texts_df.mapInArrow(vectorize, schema)


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    for batch, batch_features in _featurize_batches(
        batches, model.settings, model.features
    ):
        dot_products = np.array(
            [
                (model.weights[indices] * counts).sum()
                for indices, counts in batch_features
            ]
        )
        scores = np.exp(-np.logaddexp(0, -model.intercept - dot_products))
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})


def _featurize_batches(
    batches: Iterable[pa.RecordBatch], settings: ToxicitySettings, features: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]]:
    """Yield each batch with the sorted feature indices and log-scaled counts of each text."""
    is_feature = np.zeros(1 << settings.hash_bits, bool)
    is_feature[features] = True
    hash_to_index = np.cumsum(is_feature, dtype=np.int32) - 1

    def featurize_text(text: str) -> tuple[np.ndarray, np.ndarray]:
        hashes = settings.ngrams(text)
        matched, counts = np.unique(hashes[is_feature.take(hashes)], return_counts=True)
        return hash_to_index[matched], np.log2(
            1 + counts / math.sqrt(1 + len(text) / _TYPICAL_TEXT_CHARS)
        )

    for batch in slice_batches(batches, "text"):
        yield batch, [featurize_text(text) for text in batch["text"].to_pylist()]
