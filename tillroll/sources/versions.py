"""Version history for stored tables: one small, consecutively numbered manifest per commit.

Each manifest holds all the metadata needed to read that version. The latest one is found by
exponential search over version numbers, which avoids directory listings as the history grows.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillroll.sources import files

MAX_TRACKED_BATCHES = 100


class Part(NamedTuple):
    """A data directory, relative to the table path, that has been compacted ``level`` times."""

    folder: str
    level: int = 0
    n_buckets: int = 1


@dataclass(frozen=True)
class Version:
    """A table snapshot after commit ``number``: its parts and recent batch IDs, oldest first."""

    number: int = 0
    parts: tuple[Part, ...] = ()
    batches: tuple[str, ...] = ()
    schema: dict | None = None

    def followed_by(
        self, batch_id: str, parts: tuple[Part, ...], schema: dict
    ) -> Version:
        """Build the next version from the given batch ID, parts and schema."""
        return Version(
            self.number + 1,
            parts,
            (*self.batches, batch_id)[-MAX_TRACKED_BATCHES:],
            schema,
        )


class VersionHistory:
    """Reads and commits the manifests in a table's ``_versions`` directory."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._spark = spark
        self._folder = f"{table_path}/_versions"
        self._known = Version()

    def latest(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed."""
        number, step = self._known.number, 1
        while files.exists(self._spark, self._path(number + step)):
            number, step = number + step, step * 2
        while step := step // 2:
            number += step * files.exists(self._spark, self._path(number + step))
        if number != self._known.number:
            self._known = self._read(number)
        return self._known

    def after(self, batch_id: str) -> Version:
        """Return the version committed by a batch, which must be recent enough to be tracked."""
        return self._read(self._number_of(batch_id))

    def before(self, batch_id: str | None) -> Version:
        """Return the version preceding a batch, or the latest if the batch is not recorded."""
        latest = self.latest()
        return (
            self._read(self._number_of(batch_id) - 1)
            if batch_id in latest.batches
            else latest
        )

    def commit(self, version: Version) -> None:
        """Atomically write a version's manifest, making it the current version."""
        files.publish_text(
            self._spark, self._path(version.number), json.dumps(asdict(version))
        )
        self._known = version

    def _number_of(self, batch_id: str) -> int:
        latest = self.latest()
        return latest.number - latest.batches[::-1].index(batch_id)

    def _read(self, number: int) -> Version:
        if number in (0, self._known.number):
            return self._known if number else Version()
        manifest = json.loads(files.read_text(self._spark, self._path(number)))
        parts = tuple(Part(*part) for part in manifest["parts"])
        return Version(number, parts, tuple(manifest["batches"]), manifest["schema"])

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:08d}.json"
