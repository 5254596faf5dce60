"""Job inputs: the tables in a data directory and the shared views derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelfit.functions.columns import is_valid_rating
from reelfit.functions.genres import STANDARD_GENRES, GenreVocabulary
from reelfit.models.boosting import TreeSettings
from reelfit.models.comparison import ModelSpec
from reelfit.models.families import (
    ModelFamily,
    Lambdas,
    get_study_families,
    override_lambdas,
)
from reelfit.operators.features import Catalog
from reelfit.operators.splits import (
    HOLDOUT_SAMPLING,
    RESAMPLING_CONFIG,
    Splits,
    get_or_create_splits,
    split_ratings,
)
from reelfit.sources.archives import ZIP_GLOB, read_zip_folder
from reelfit.sources.tables import SCHEMAS, read_table, stream_table, table_path
from reelfit.sources.text_files import read_text_lines, stream_text_lines
from reelfit.storage import files
from reelfit.storage.stages import StageCache

_ARCHIVES_TABLE = "export_archives"


@dataclass(frozen=True)
class Inputs:
    """Reader for a data directory. Text lines and archives may be stored as raw files or tables."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        """Return whether the named table exists in the directory."""
        return files.exists(self.spark, table_path(self.folder, name))

    def table(self, name: str) -> DataFrame:
        """Read the named table without filtering."""
        return read_table(self.spark, self.folder, name)

    def usable_ratings(self) -> DataFrame:
        """Return ratings with a user ID, a movie ID and a finite value. Duplicates are kept."""
        return self.table("ratings").filter(is_valid_rating())

    def events(self) -> DataFrame:
        """Return feed events deduplicated by ``event_id``, including invalid ones."""
        return self.table("rating_feed").dropDuplicates(["event_id"])

    def feed_stream(self) -> DataFrame:
        """Read the feed as a stream, including redelivered events."""
        return stream_table(self.spark, self.folder, "rating_feed")

    @cached_property
    def genres(self) -> GenreVocabulary:
        """The vocabulary from ``genre_list``, or the standard vocabulary if that table is missing."""
        if not self.has("genre_list"):
            return STANDARD_GENRES
        return GenreVocabulary.from_table(self.table("genre_list"))

    def catalog(self, genres: GenreVocabulary | None = None) -> Catalog:
        """Parse ``movies`` into a catalog. ``genres`` defaults to the directory's vocabulary."""
        return Catalog.of(self.table("movies"), genres or self.genres)

    def family(self, name: str, lambdas: Lambdas = None) -> ModelFamily:
        """Return the named model family, overriding its preset with ``lambdas`` if given."""
        families = {family.name: family for family in get_study_families(self.genres)}
        if name not in families:
            raise ValueError(f"{name!r} is none of the families {', '.join(families)}")
        return override_lambdas(self.spark, families[name], lambdas)

    def choice(
        self, model: str, lambdas: Lambdas, tree_settings: TreeSettings
    ) -> ModelSpec:
        """Build the spec for a model named ``additive_<family>`` or ``boosted_<family>``."""
        model_type, _, family_name = model.partition("_")
        if model_type not in ("additive", "boosted"):
            raise ValueError(f"the model {model!r} is neither additive nor boosted")
        if model_type == "additive" and tree_settings != TreeSettings():
            raise ValueError(f"tree settings cannot apply to {model}")
        return ModelSpec(
            self.family(family_name, lambdas),
            tree_settings if model_type == "boosted" else None,
        )

    def lines(self, name: str) -> DataFrame:
        """Read lines from the named table, or from text files if the directory has no tables."""
        if self._has_tables():
            return self.table(name)
        return read_text_lines(self.spark, self.folder)

    def line_stream(self, name: str) -> DataFrame:
        """Read the same source as ``lines``, as a stream."""
        if self._has_tables():
            return stream_table(self.spark, self.folder, name)
        return stream_text_lines(self.spark, self.folder)

    def archives(self) -> DataFrame:
        """Read the ``export_archives`` table, falling back to the directory's zip files."""
        if self.has(_ARCHIVES_TABLE):
            return self.table(_ARCHIVES_TABLE)
        return read_zip_folder(self.spark, self.folder)

    def holdout(self, *, with_times: bool = True) -> Splits:
        """Split the valid ratings into development (training) and holdout (test) sets.

        Splitting materializes the rows, so pass ``with_times=False`` if ``rated_at`` isn't needed.
        """
        ratings = self.usable_ratings()
        return split_ratings(
            ratings if with_times else ratings.drop("rated_at"), HOLDOUT_SAMPLING
        )

    def resampled(self, *, with_times: bool = True) -> Splits:
        """Return the train/test splits used for model comparison, which exclude holdout rows."""
        return split_ratings(
            self.holdout(with_times=with_times).train(), RESAMPLING_CONFIG
        )

    def rating_stages(
        self, output_dir: str, extra_tables: Sequence[str] = ()
    ) -> StageCache:
        """Return a resumable stage cache invalidated by changes to ratings, movies or ``extra_tables``."""
        names = filter(self.has, ("ratings", "movies", *extra_tables))
        paths = [table_path(self.folder, name) for name in names]
        return StageCache.reading(self.spark, output_dir, paths)

    def archive_stages(self, output_dir: str) -> StageCache:
        """Return a resumable stage cache invalidated by changes to the archives."""
        if self.has(_ARCHIVES_TABLE):
            return StageCache.reading(
                self.spark, output_dir, [table_path(self.folder, _ARCHIVES_TABLE)]
            )
        return StageCache.reading(self.spark, output_dir, [self.folder], ZIP_GLOB)

    def pairs(self, splits_dir: str | None) -> Splits:
        """Return the ``resampled`` splits, cached in ``splits_dir`` (if given) for reuse across jobs."""
        if splits_dir is None:
            return self.resampled(with_times=False)
        return get_or_create_splits(self.rating_stages(splits_dir), self.resampled)

    def _has_tables(self) -> bool:
        return any(map(self.has, SCHEMAS))
