"""Deterministic stratified sampling with an exact row count per rating stratum.

A row's sort key (``ticket``) for a sample is the MD5 of ``<seed>:<sample>:<row_id>``, with its id
as tiebreaker. Each sample takes the lowest sort keys per stratum, so it is independent of row order
and partitioning. Hashes are uniform, so the cutoff lies in a narrow band around the sampling
fraction. Only the rows in that band, a few times the square root of the stratum size, are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reelfit.functions.literals import typed_literal
from reelfit.operators.ordering import add_row_numbers
from reelfit.operators.quantiles import Quantiles, compute_exact_quantiles
from reelfit.storage.scratch import materialize

_QUARTILES = (0.25, 0.5, 0.75)
_EMPTY_QUANTILES = Quantiles(0, (0.0, 0.0, 0.0), (0, 0, 0))

# Half-width of the hash band, in standard deviations.
_BAND_STDDEVS = 6
# Sort keys outside the band are replaced with these sentinel values, which compress well.
_BELOW, _ABOVE = -1, 1 << 60


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling parameters: the seed, number of independent samples and sampling fraction."""

    seed: int
    times: int = 1
    share: float = 0.1

    def __post_init__(self) -> None:
        if self.times < 1 or not 0 < self.share <= 1:
            raise ValueError(
                f"{self} needs at least one sample and a share above 0, up to 1"
            )

    @property
    def sample_numbers(self) -> range:
        """The 1-based sample numbers."""
        return range(1, self.times + 1)

    def quota(self, n_rows: int) -> int:
        """Return the sample size for ``n_rows``, rounded up using exact decimal arithmetic."""
        return math.ceil(n_rows * Fraction(str(self.share)))


def add_sample_flags(ratings: DataFrame, config: SamplingConfig) -> DataFrame:
    """Add ``stratum``, ``stratum_rows`` and ``is_candidate_<n>`` (whether the row is in sample n).

    The ratings must be usable and have a unique numeric or string ``row_id``. A row's stratum is
    the number of rating quartiles it exceeds. Rows are hashed once and materialized, so the result
    is cheap to reuse.
    """
    quartiles = compute_exact_quantiles(ratings, "rating", _QUARTILES).get(
        0, _EMPTY_QUANTILES
    )
    stratum_sizes = [
        b - a for a, b in pairwise([0, *quartiles.n_at_or_below, quartiles.n_rows])
    ]
    stratum_sql = " + ".join(
        f"int(rating > {quartile!r}D)" for quartile in quartiles.values
    )
    hashed_df = ratings.selectExpr(
        "*",
        f"{stratum_sql} AS stratum",
        *(
            f"md5('{config.seed}:{n}:' || row_id) AS hash_{n}"
            for n in config.sample_numbers
        ),
    )

    columns = [*ratings.columns, "stratum"]
    flagged_df = _flag_within_band(hashed_df, columns, stratum_sizes, config)
    if flagged_df is None:
        flagged_df = _flag_by_sorting(hashed_df, columns, stratum_sizes, config)
    return flagged_df.withColumn(
        "stratum_rows", _lookup_by_stratum(stratum_sizes, "bigint")
    )


def get_sampled_rows(ratings: DataFrame, config: SamplingConfig) -> DataFrame:
    """Return the rows of every sample, with ``sample_no``, ``stratum`` and ``stratum_rows``."""
    memberships = F.array(
        *(F.when(F.col(f"is_candidate_{n}"), n) for n in config.sample_numbers)
    )
    return (
        add_sample_flags(ratings, config)
        .select(
            F.explode(memberships).alias("sample_no"),
            *ratings.columns,
            "stratum",
            "stratum_rows",
        )
        .filter(F.col("sample_no").isNotNull())
    )


def _lookup_by_stratum(values: Sequence, data_type: str) -> Column:
    return typed_literal(values, f"array<{data_type}>")[F.col("stratum")]


def _compute_hash_band(n_rows: int, sample_fraction: float) -> dict[str, str]:
    stddev = (math.sqrt(n_rows * sample_fraction * (1 - sample_fraction)) + 2) / max(
        n_rows, 1
    )
    margin = _BAND_STDDEVS * stddev

    def to_hex_hash(fraction: float) -> str:
        return f"{min(max(int(fraction * 2**128), 0), 2**128 - 1):032x}"

    return {
        "low": to_hex_hash(sample_fraction - margin),
        "high": to_hex_hash(sample_fraction + margin),
    }


def _flag_within_band(
    hashed_df: DataFrame,
    columns: Sequence[str],
    stratum_sizes: Sequence[int],
    config: SamplingConfig,
) -> DataFrame | None:
    """Flag the sampled rows by ranking the rows in the band on the leading 60 bits of the hash.

    Returns None if this doesn't produce the exact sample size in every stratum.
    """
    sample_numbers = config.sample_numbers
    bands = [_compute_hash_band(size, config.share) for size in stratum_sizes]
    banded_df = hashed_df.withColumn(
        "band", _lookup_by_stratum(bands, "struct<low:string,high:string>")
    )
    sort_keys = (
        f"""CASE WHEN hash_{n} > band.high THEN {_ABOVE} WHEN hash_{n} < band.low THEN {_BELOW}
        ELSE bigint(conv(left(hash_{n}, 15), 16, 10)) END AS ticket_{n}"""
        for n in sample_numbers
    )
    materialized_df = materialize(banded_df.selectExpr(*columns, *sort_keys))

    window = Window.partitionBy("sample_no", "stratum").orderBy("ticket")
    cutoff_rows = (
        _explode_samples(materialized_df, [f"ticket_{n}" for n in sample_numbers])
        .filter(F.col("ticket") != _ABOVE)
        .groupBy("sample_no", "stratum", "ticket")
        .count()
        .withColumn("rank", F.sum("count").over(window))
        .filter(
            F.col("rank")
            == _lookup_by_stratum(
                [config.quota(size) for size in stratum_sizes], "bigint"
            )
        )
        .collect()
    )
    if len(cutoff_rows) < config.times * sum(size > 0 for size in stratum_sizes):
        return None
    return materialized_df.select(
        *columns,
        *(_is_sampled(n, f"ticket_{n}", "bigint", cutoff_rows) for n in sample_numbers),
    )


def _flag_by_sorting(
    hashed_df: DataFrame,
    columns: Sequence[str],
    stratum_sizes: Sequence[int],
    config: SamplingConfig,
) -> DataFrame:
    """Flag the sampled rows using a global sort on the full sort keys.

    This is the fallback for non-uniform hashes, such as rows left by a sample with the same seed.
    """
    sort_keys = {n: f"struct(hash_{n} AS hash, row_id)" for n in config.sample_numbers}
    ranked_df = add_row_numbers(
        _explode_samples(hashed_df, sort_keys.values()),
        ["sample_no", "stratum", "ticket"],
    )
    group_sizes = list(stratum_sizes) * config.times
    offsets = accumulate(group_sizes, initial=0)
    cutoff_ranks = [
        offset + config.quota(size)
        for offset, size in zip(offsets, group_sizes)
        if size
    ]
    cutoff_rows = ranked_df.filter(F.col("row_no").isin(cutoff_ranks)).collect()
    sort_key_type = dict(ranked_df.dtypes)["ticket"]
    flags = (
        _is_sampled(n, sort_key, sort_key_type, cutoff_rows)
        for n, sort_key in sort_keys.items()
    )
    return materialize(hashed_df.select(*columns, *flags))


def _explode_samples(df: DataFrame, sort_keys: Iterable[str]) -> DataFrame:
    structs = (
        f"struct({n} AS sample_no, {sql} AS ticket)"
        for n, sql in enumerate(sort_keys, 1)
    )
    return df.selectExpr("stratum", f"inline(array({', '.join(structs)}))")


def _is_sampled(
    sample_no: int, sort_key: str, sort_key_type: str, cutoff_rows: Sequence[Row]
) -> Column:
    """Return whether a row's sort key is at or below the sample's cutoff for its stratum."""
    cutoffs = [None] * (len(_QUARTILES) + 1)
    for row in cutoff_rows:
        if row.sample_no == sample_no:
            cutoffs[row.stratum] = row.asDict(recursive=True)["ticket"]
    return (F.expr(sort_key) <= _lookup_by_stratum(cutoffs, sort_key_type)).alias(
        f"is_candidate_{sample_no}"
    )
