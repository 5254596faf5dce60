"""Version numbering for a storage location: claim the next version and find the latest.

::

    <location>/_claims/v000002     claim marker; the one writer that creates it owns the number
    <location>/_current            pointer to a committed version

Claim markers outlive their versions, so a number is never reused and there are no gaps above the
pointer. A reader follows the pointer and probes for later claims, at a cost independent of history
length. The pointer is only an optimization: the result is the same if it is stale, partially
written or missing.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from reelfit.storage import files

_log = logging.getLogger(__name__)

_VERSION = re.compile(r"v[0-9]{6,}")

# A job that saves repeatedly, such as a stream, retains only this many of its claims per location.
_KEPT_CLAIMS = 1000
_owned_claim_markers: dict[str, deque[files.ExclusiveMarkerFile]] = defaultdict(deque)


def number_of(version: str) -> int:
    """Parse the number from a version name."""
    return int(version[1:])


@dataclass(frozen=True)
class VersionStore:
    """The versions at a storage location. Safe for concurrent readers and writers."""

    spark: SparkSession
    location: str

    def claim(self) -> str:
        """Reserve a new version exclusively for this writer and return its name."""
        latest_number = next(map(number_of, self.newest_first()), 0)
        markers = _owned_claim_markers[files.qualify_path(self.spark, self.location)]
        for number in count(latest_number + 1):
            with suppress(FileExistsError):
                markers.append(
                    files.ExclusiveMarkerFile(self.spark, self._claim_path(number))
                )
                break
        if len(markers) > _KEPT_CLAIMS:
            markers.popleft().remove()
        return _format_version(number)

    def newest_first(self) -> Iterator[str]:
        """Yield versions newest first, including uncommitted ones.

        Directories are listed only if there is no valid pointer or the caller iterates past it.
        """
        if current := self._pointed():
            candidates = count(current + 1)
            next_free = next(
                n
                for n in candidates
                if not files.exists(self.spark, self._claim_path(n))
            )
            yield from map(_format_version, reversed(range(current, next_free)))
        folders = (self.location, f"{self.location}/_claims")
        names = {
            name for folder in folders for name in files.list_names(self.spark, folder)
        }
        yield from sorted(
            filter(_VERSION.fullmatch, names), key=number_of, reverse=True
        )

    def point_to(self, version: str) -> None:
        """Advance the pointer to a committed version."""
        try:
            if number_of(version) > self._pointed():
                files.overwrite_text(
                    self.spark, f"{self.location}/_current", f"{version}\n"
                )
        except Py4JJavaError:
            _log.warning(
                "could not point %s to %s", self.location, version, exc_info=True
            )

    def _pointed(self) -> int:
        """Return the pointer's version number, or 0 if it is missing or being written."""
        try:
            text = (
                files.read_text_if_present(self.spark, f"{self.location}/_current")
                or ""
            )
        except Py4JJavaError:
            return 0
        return (
            number_of(text)
            if text.endswith("\n") and _VERSION.fullmatch(text[:-1])
            else 0
        )

    def _claim_path(self, number: int) -> str:
        return f"{self.location}/_claims/{_format_version(number)}"


def _format_version(number: int) -> str:
    return f"v{number:06d}"
