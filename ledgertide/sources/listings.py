"""Versioned manifests that track a table's data directories.

A change is committed by creating the next manifest, which only one writer can do. Manifests are
immutable, and their version numbers are contiguous.
"""

import json
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from ledgertide.sources.folders import Folder

MANIFESTS_FOLDER = "_listings"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table.

    `sizes` maps each directory in `folders` to its size in bytes. `added` lists the directories
    in which this version wrote new rows, as opposed to rewritten ones. `last_batches` holds the
    last batch committed from each source, and `origins` the lineage of each bucket of a derived
    table.
    """

    version: int = 0
    folders: list[str] = field(default_factory=list)
    sizes: dict[str, int] = field(default_factory=dict)
    added: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    origins: dict[str, str] = field(default_factory=dict)
    schema: dict | None = None


def manifest_file_name(version: int) -> str:
    """Return the manifest file name for a version."""
    return f"{version:010d}.json"


def find_latest_version(file_exists: Callable[[str], bool]) -> int:
    """Find the latest manifest version by binary search, since streaming creates many versions."""

    def is_missing(version: int) -> bool:
        return not file_exists(manifest_file_name(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


class ManifestLog:
    """The manifest history of the table at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/{MANIFESTS_FOLDER}")

    def newest(self) -> Manifest:
        version = find_latest_version(self._folder.has)
        if version == 0:
            return Manifest()
        return Manifest(
            **json.loads(self._folder.read_text(manifest_file_name(version)))
        )

    def advance(self, update_fn: Callable[[Manifest], Manifest]) -> None:
        """Apply `update_fn` to the latest manifest and commit it, retrying on write conflicts."""
        while True:
            current_manifest = self.newest()
            next_manifest = replace(
                update_fn(current_manifest), version=current_manifest.version + 1
            )
            manifest_json = json.dumps(asdict(next_manifest))
            if self._folder.create_text(
                manifest_file_name(next_manifest.version), manifest_json
            ):
                return
