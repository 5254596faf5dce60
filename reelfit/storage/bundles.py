"""Bundles: versioned sets of named tables that are saved together and replaced atomically.

::

    <location>/v000002/<name>/part-*.parquet
    <location>/v000002/_manifest.json

Each save claims a new version (see ``versions``) and commits by writing its manifest. Readers use
the latest committed version, so an interrupted save leaves the previous results readable, and a job
can read a bundle while writing its next version. Concurrent saves never share a directory: the one
that started last wins in full, and an append that would lose another writer's rows is rejected.

After a commit, superseded versions are deleted if this run saved them. Versions from earlier runs
are never modified or deleted; they are just no longer visible to readers.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelfit.concurrency import map_concurrently
from reelfit.storage import files
from reelfit.storage.buckets import BucketSpec
from reelfit.storage.versions import VersionStore, number_of

_log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_RESULT_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")

# Versions saved by this run and not yet deleted, keyed by location and version name.
_owned_versions: dict[str, dict[str, Bundle]] = defaultdict(dict)


class BundleError(RuntimeError):
    """A bundle is missing or incomplete, or an append conflicts with a concurrent write."""


@dataclass(frozen=True, eq=False)
class Bundle(Mapping[str, DataFrame]):
    """A saved version: a mapping of table names to DataFrames, with JSON metadata in ``notes``.

    ``own_folder`` is set only in the run that saved the version, so only that run can delete it.
    """

    spark: SparkSession
    location: str
    version: str
    manifest: dict[str, Any]
    own_folder: files.OwnedDirectory | None = None

    def __getitem__(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self.manifest["schemas"][name])
        folders = self.folders(name)
        bucket_spec = self.manifest.get("buckets", {}).get(name)
        if bucket_spec is not None and len(folders) == 1:
            return BucketSpec(*bucket_spec).read(self.spark, *folders, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def __iter__(self) -> Iterator[str]:
        return iter(self.manifest["schemas"])

    def __len__(self) -> int:
        return len(self.manifest["schemas"])

    @property
    def notes(self) -> dict[str, Any]:
        """The settings and metrics saved with the tables."""
        return self.manifest["notes"]

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories: one for the initial write and one per append."""
        return [
            f"{self.location}/{version}/{name}"
            for version in self.manifest["bytes"][name]
        ]

    def versions_in_use(self) -> set[str]:
        """Return the versions that hold this bundle's manifest or data."""
        return {self.version}.union(*self.manifest["bytes"].values())

    def size_in_bytes(self) -> int:
        """Return the total size of the bundle's files, as recorded when they were saved."""
        return sum(
            size for sizes in self.manifest["bytes"].values() for size in sizes.values()
        )

    def part(self, versions: Collection[str]) -> Bundle:
        """Return a view containing only the rows added by the given versions."""
        sizes = {
            name: {
                version: size
                for version, size in version_sizes.items()
                if version in versions
            }
            for name, version_sizes in self.manifest["bytes"].items()
        }
        return replace(self, manifest={**self.manifest, "bytes": sizes})

    def only(self, name: str) -> Bundle:
        """Return a view containing only the named table."""
        entries = {
            key: {name: self.manifest[key][name]} for key in ("schemas", "bytes")
        }
        return replace(self, manifest={**self.manifest, **entries})

    def remove_superseded(self) -> None:
        """Delete older versions that this run saved here and this bundle does not reference."""
        owned = _owned_versions[files.qualify_path(self.spark, self.location)]
        for version in set(owned) - self.versions_in_use():
            if number_of(version) < number_of(self.version) and version in owned:
                saved = owned.pop(version)
                on_disk = _read_version(self.spark, self.location, version)
                # If the location was cleared since, another run may have reused this version name.
                if (
                    on_disk is not None
                    and on_disk.manifest.get("save_id") == saved.manifest["save_id"]
                ):
                    saved.own_folder.remove()

    def require_intact(self) -> Bundle:
        """Return this bundle, or raise if any directory's size differs from the manifest."""
        for name, sizes in self.manifest["bytes"].items():
            for folder, expected_size in zip(self.folders(name), sizes.values()):
                if files.size_in_bytes(self.spark, folder) != expected_size:
                    raise BundleError(
                        f"{folder} is missing or has changed since it was saved"
                    )
        return self


def save_bundle(
    spark: SparkSession,
    location: str,
    tables: Mapping[str, DataFrame],
    *,
    notes: Mapping[str, Any] | None = None,
    append_to: Bundle | None = None,
    check: Callable[[Bundle], None] | None = None,
    keep_superseded: bool = False,
    buckets: Mapping[str, BucketSpec] | None = None,
) -> Bundle:
    """Save named tables as a new version at ``location``, creating the location if needed.

    To append, pass the location's current version as ``append_to``; its rows are referenced rather
    than copied. ``check`` validates the written tables before the commit; if it raises, readers
    never see them. DataFrames read from a superseded version become invalid once it is deleted,
    which ``keep_superseded`` prevents. Tables named in ``buckets`` are written and read back with
    that bucketing.
    """
    buckets = dict(buckets or {})
    for name in tables:
        if not _RESULT_NAME.fullmatch(name):
            raise ValueError(f"{name!r} cannot name a result")
    base_manifest = (
        append_to.manifest if append_to is not None else {"schemas": {}, "bytes": {}}
    )
    schemas = dict(base_manifest["schemas"])
    sizes = dict(base_manifest["bytes"])

    def write_table(name: str) -> int | None:
        df = tables[name]
        folder = f"{version_dir.path}/{name}"
        if name in buckets:
            buckets[name].write(df, folder)
        else:
            df.write.parquet(folder)
        return files.size_in_bytes(spark, folder)

    for name, df in tables.items():
        if name in schemas and dict(append_to[name].dtypes) != dict(df.dtypes):
            raise ValueError(f"rows appended to {name!r} must have its columns")
        schemas.setdefault(name, df.schema.jsonValue())

    manifest = {
        "schemas": schemas,
        "bytes": sizes,
        "buckets": buckets,
        "notes": dict(notes or {}),
    }
    manifest["save_id"] = uuid.uuid4().hex
    version = VersionStore(spark, location).claim()
    version_dir = files.OwnedDirectory(spark, f"{location}/{version}")
    bundle = Bundle(spark, location, version, manifest, version_dir)
    try:
        for name, size in zip(tables, map_concurrently(spark, write_table, tables)):
            sizes[name] = {**sizes.get(name, {}), version: size}
        if check is not None:
            check(bundle)
        _require_no_concurrent_write(bundle, append_to)
        files.create_text(
            spark, f"{location}/{version}/{_MANIFEST}", json.dumps(manifest)
        )
        # Check again: if two appends commit simultaneously, at least one now detects the conflict.
        _require_no_concurrent_write(bundle, append_to)
    except Exception:
        version_dir.remove()
        raise
    VersionStore(spark, location).point_to(version)
    _log.info("saved %s in %s/%s", ", ".join(tables), location, version)
    _owned_versions[files.qualify_path(spark, location)][version] = bundle
    if not keep_superseded:
        bundle.remove_superseded()
    return bundle


def find_bundle(spark: SparkSession, location: str) -> Bundle | None:
    """Return the latest committed version at ``location``, or None if there isn't one."""
    claimed_versions = VersionStore(spark, location).newest_first()
    candidates = (
        _read_version(spark, location, version) for version in claimed_versions
    )
    return next((bundle for bundle in candidates if bundle is not None), None)


def load_bundle(spark: SparkSession, location: str) -> Bundle:
    """Load the latest bundle at ``location``, raising ``BundleError`` if missing or incomplete."""
    bundle = find_bundle(spark, location)
    if bundle is None:
        raise BundleError(f"no finished bundle at {location}")
    return bundle.require_intact()


def _read_version(spark: SparkSession, location: str, version: str) -> Bundle | None:
    manifest_json = files.read_text_if_present(
        spark, f"{location}/{version}/{_MANIFEST}"
    )
    return (
        None
        if manifest_json is None
        else Bundle(spark, location, version, json.loads(manifest_json))
    )


def _require_no_concurrent_write(new: Bundle, base: Bundle | None) -> None:
    """Raise ``BundleError`` if another save has committed since the append's ``base`` version."""
    if base is None:
        return
    claimed_versions = VersionStore(new.spark, new.location).newest_first()
    for version in takewhile(
        lambda name: number_of(name) > number_of(base.version), claimed_versions
    ):
        if (
            version != new.version
            and _read_version(new.spark, new.location, version) is not None
        ):
            raise BundleError(
                f"{new.location} has changed since {base.version}; append again"
            )
