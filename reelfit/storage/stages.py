"""Stage output caching, which lets a long job resume after its last completed stage."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit import __version__
from reelfit.storage.bundles import Bundle, find_bundle, save_bundle

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageCache:
    """A cache directory with one bundle per completed stage.

    Each bundle stores a fingerprint of its input files, settings and library version. A stage is
    reused only if the fingerprint matches, so restarts are cheap and reruns never use stale output.
    """

    spark: SparkSession
    folder: str
    fingerprint: str

    @classmethod
    def reading(
        cls,
        spark: SparkSession,
        folder: str,
        input_paths: Sequence[str],
        pattern: str = "*",
    ) -> StageCache:
        """Create a cache keyed on the paths, sizes and modification times of the matching files."""
        files_df = spark.read.format("binaryFile").load(
            list(input_paths), pathGlobFilter=pattern, recursiveFileLookup=True
        )
        checksum = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return cls(spark, folder, __version__).depending_on(
            files_df.agg(checksum).collect()[0][0]
        )

    def depending_on(self, settings: object) -> StageCache:
        """Return a cache that is also keyed on ``settings``, which must have a stable ``repr``."""
        digest = hashlib.sha256(repr((self.fingerprint, settings)).encode()).hexdigest()
        return replace(self, fingerprint=digest)

    def within(self, name: str) -> StageCache:
        """Return a cache scoped to a subdirectory."""
        return replace(self, folder=f"{self.folder}/{name}")

    def run(
        self,
        name: str,
        build_fn: Callable[[], Mapping[str, DataFrame]],
        settings: object = None,
        check: Callable[[Bundle], None] | None = None,
    ) -> Bundle:
        """Return a stage's tables, calling ``build_fn`` only if they are missing or stale."""

        def build_and_save(location: str, notes: dict[str, str]) -> Bundle:
            return save_bundle(
                self.spark, location, build_fn(), notes=notes, check=check
            )

        return self.saving(name, build_and_save, settings)

    def saving(
        self,
        name: str,
        save_fn: Callable[[str, dict[str, str]], Bundle],
        settings: object = None,
    ) -> Bundle:
        """Like ``run``, but ``save_fn`` writes the bundle, given its location and notes."""
        stage = self.within(name).depending_on(settings)
        cached = self.find(name, settings)
        return (
            save_fn(stage.folder, {"fingerprint": stage.fingerprint})
            if cached is None
            else cached
        )

    def find(self, name: str, settings: object = None) -> Bundle | None:
        """Return a stage's cached tables, or None if they are missing or stale."""
        stage = self.within(name).depending_on(settings)
        cached = find_bundle(self.spark, stage.folder)
        if cached is None or cached.notes.get("fingerprint") != stage.fingerprint:
            return None
        _log.info("reusing %s/%s", stage.folder, cached.version)
        return cached.require_intact()
