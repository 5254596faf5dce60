"""The study's three model families, which differ in the genres they use."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reelfit.functions.genres import GenreVocabulary
from reelfit.functions.literals import create_small_df
from reelfit.models.effects import Shrinkage
from reelfit.storage.bundles import find_bundle

# Optional override for a family's preset: a shrinkage pair, or the path to a saved lambdas table.
Lambdas = Shrinkage | str | None


@dataclass(frozen=True)
class ModelFamily:
    """A set of genre features and the default shrinkage to use without tuning.

    The additive model fits one effect per genre. The tree model uses a raw flag per genre, and its
    additive baseline includes genre effects only if ``trees_use_genre_effects`` is set.
    """

    name: str
    genres: tuple[str, ...]
    preset: Shrinkage
    trees_use_genre_effects: bool = False

    @property
    def genres_under_trees(self) -> tuple[str, ...]:
        """The genres included in the tree model's additive baseline."""
        return self.genres if self.trees_use_genre_effects else ()


# Preset (movie, user) shrinkage for models with no genres, two genres and all genres.
BASIC_PRESET = Shrinkage(4.3, 5.3)
TWO_GENRE_PRESET = Shrinkage(4.9, 5.3)
ALL_GENRE_PRESET = Shrinkage(5.4, 5.3)

BASIC_FAMILY = ModelFamily("basic", (), BASIC_PRESET)
TWO_GENRE_FAMILY = ModelFamily("two_genre", ("Drama", "Horror"), TWO_GENRE_PRESET)


def all_genre(genres: GenreVocabulary) -> ModelFamily:
    """Return the family that uses every genre in the vocabulary."""
    return ModelFamily(
        "all_genre", genres.labels, ALL_GENRE_PRESET, trees_use_genre_effects=True
    )


def get_study_families(genres: GenreVocabulary) -> tuple[ModelFamily, ...]:
    """Return the families that the study tunes and compares."""
    return BASIC_FAMILY, TWO_GENRE_FAMILY, all_genre(genres)


def build_preset_lambdas(
    spark: SparkSession, families: Iterable[ModelFamily]
) -> DataFrame:
    """Build a DataFrame with each family's preset lambdas."""
    rows = [
        (family.name, family.preset.movie, family.preset.user) for family in families
    ]
    return create_small_df(
        spark, rows, "family string, lambda_movie double, lambda_user double"
    )


def collect_shrinkage_by_family(lambdas: DataFrame) -> dict[str, Shrinkage]:
    """Collect a lambdas table with one row per family into a dict keyed by family name."""
    return {
        row.family: Shrinkage(row.lambda_movie, row.lambda_user)
        for row in lambdas.collect()
    }


def override_lambdas(
    spark: SparkSession, family: ModelFamily, lambdas: Lambdas
) -> ModelFamily:
    """Return a copy of the family with its preset overridden by ``lambdas``, if provided.

    A path may point to a tuning job's output directory, a bundle, or a plain Parquet table.
    """
    if not isinstance(lambdas, str):
        return replace(family, preset=lambdas or family.preset)
    bundle = find_bundle(spark, f"{lambdas}/lambdas") or find_bundle(spark, lambdas)
    shrinkages = collect_shrinkage_by_family(
        spark.read.parquet(lambdas) if bundle is None else bundle["lambdas"]
    )
    if family.name not in shrinkages:
        raise ValueError(f"{lambdas} has no lambdas for the family {family.name}")
    return replace(family, preset=shrinkages[family.name])
