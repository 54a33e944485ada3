"""Versioned output directories in which a failed job never corrupts the previous result.

Each write goes to a new directory, `table_version=<n>`, and is committed by creating a small manifest.
Nothing is overwritten or deleted, so reads can run concurrently with batch or streaming writes. Manifests
are numbered consecutively, so the latest is found in a few lookups without listing their directory.
"""

import json
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession

from airtally.sources.files import Location

VERSION = "table_version"


def manifest_name(version: int) -> str:
    """Return a manifest's path relative to the table root."""
    return f"_manifests/{version:012d}.json"


def find_latest_version(exists: Callable[[int], bool], known_version: int) -> int:
    """Find the latest of the consecutive versions 1, 2, 3, ... by exponential search from `known_version`.

    Takes a single lookup if `known_version` is already the latest.
    """
    step = 1
    while exists(known_version + step):
        known_version, step = known_version + step, 2 * step
    return known_version + bisect_left(
        range(1, step), True, key=lambda offset: not exists(known_version + offset)
    )


class VersionedFolder:
    """Stores numbered versions of any output that can be written to a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self._remembered = 0, "{}"

    def manifest(self) -> dict:
        """Return the manifest of the latest committed version, or an empty dict if there is none."""
        cached_version, manifest_json = self._remembered
        latest_version = find_latest_version(
            lambda v: (self.root / manifest_name(v)).exists(), cached_version
        )
        if latest_version > cached_version:
            manifest_json = (
                (self.root / manifest_name(latest_version)).read_bytes().decode()
            )
            self._remembered = latest_version, manifest_json
        return json.loads(manifest_json)

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return self.manifest().get("version", 0)

    def folder(self, version: int) -> str:
        """Return the path of a version's data directory."""
        return f"{self.root.path}/{VERSION}={version}"

    def publish(
        self, write_fn: Callable[[str], dict | None] | None = None, **description
    ) -> int:
        """Commit a new version and return its number.

        `write_fn`, if given, populates the version's directory and may return manifest fields to merge
        into `description`. Raises `FileExistsError` without committing if another writer has published
        since this instance last read the manifest.
        """
        if not self._remembered[0]:
            self.manifest()
        cached_version, previous_json = self._remembered
        version = cached_version + 1
        while Location(self.spark, self.folder(version)).exists():
            version += 1
        if write_fn:
            description |= write_fn(self.folder(version)) or {}
        manifest_json = json.dumps({"version": version, **description})
        # Fill version gaps left by failed writes with copies of the previous manifest.
        for number in range(cached_version + 1, version + 1):
            (self.root / manifest_name(number)).create_text(
                manifest_json if number == version else previous_json
            )
        self._remembered = version, manifest_json
        return version
