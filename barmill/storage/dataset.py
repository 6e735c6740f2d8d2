"""Versioned datasets with atomic writes: stage data in a new directory, then publish it.

Spark's overwrite mode deletes first and is not atomic across partitions, so readers can see a
partial load and a crash can lose data. Here Spark always writes to a new directory, and a small
numbered manifest then lists the directories that make up the dataset::

    <path>/_versions/0000000003.json
    <path>/data/<unique name>/part-*.parquet

Older versions remain readable. A single writer is assumed; if two writers start from the same
version, the second to publish fails.
"""

import json
import logging
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barmill.storage.files import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A dataset snapshot: ``parts`` maps names to subdirectories; ``notes`` is custom metadata."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    parts: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class Dataset:
    """A versioned dataset made up of the published directories under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._format = file_format
        self._options = dict(options or {})
        self._last_seen = 0

    def version(self, number: int | None = None) -> Version:
        """Load a version by number, defaulting to the latest (0 if nothing is published yet)."""
        number = self._latest_number() if number is None else number
        if not number:
            return Version()
        manifest = json.loads(self._folder.read_text(_version_file_path(number)))
        return Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version().number > 0

    def folders(self, version: Version | None = None) -> list[str]:
        """Return the full paths of a version's parts."""
        return [
            f"{self.path}/{folder}"
            for folder in (version or self.version()).parts.values()
        ]

    def superseded(self, keep_versions: int) -> list[str]:
        """List directories referenced only by versions older than the last ``keep_versions``.

        The library never deletes data; this list is for an external retention process. It includes
        directories orphaned by failed writes before the latest version. Newer unpublished
        directories are excluded, since their writes may still be in progress.
        """
        latest = self.version().number
        num_retained = max(keep_versions, 1)
        referenced = [
            set(self.version(number).parts.values()) for number in range(latest, 0, -1)
        ]
        published = {folder.split("/")[1] for folder in set().union(*referenced)}
        cutoff = max(
            self._folder.changed_at(_version_file_path(latest)).values(), default=0
        )
        staged = self._folder.changed_at("data/*").items()
        orphaned = {
            f"data/{name}"
            for name, mtime in staged
            if name not in published and mtime < cutoff
        }
        expired = orphaned.union(*referenced[num_retained:]).difference(
            *referenced[:num_retained]
        )
        return sorted(f"{self.path}/{folder}" for folder in expired)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Later writes never affect the result."""
        version = version or self.version()
        if not version.number:
            raise FileNotFoundError(f"nothing is published in {self.path}")
        return self.read_folders(version.parts.values(), version.schema)

    def read_folders(self, folders: Collection[str], schema: StructType) -> DataFrame:
        """Read ``folders``, given as paths relative to the dataset root."""
        if not folders:
            null_cols = (
                f"cast(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_cols)} WHERE false")
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.load(paths, self._format, schema)

    def replace(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Atomically replace the dataset's contents with ``rows``, then read them back."""
        number = self.version().number + 1
        parts = {"all": self.stage(rows, *partition_by)}
        return self.read(self.publish(Version(number, rows.schema, parts)))

    def clear(self) -> None:
        """Truncate the dataset. Its files are retained as part of older versions."""
        base = self.version()
        if base.parts:
            self.publish(Version(base.number + 1, base.schema))

    def append(self, rows: DataFrame, part: str | None = None) -> DataFrame:
        """Append ``rows``, then read them back.

        An existing part with the same name is replaced, which makes named appends idempotent.
        """
        base = self.version()
        folder = self.stage(rows)
        self.publish(
            Version(
                base.number + 1, rows.schema, {**base.parts, part or folder: folder}
            )
        )
        return self.read_folders([folder], rows.schema)

    def append_batch(
        self, rows: DataFrame, batch_no: int, merge_at: int = 64
    ) -> DataFrame:
        """Append a micro-batch, periodically compacting older ones to limit the directory count."""
        base, name = self.version(), f"batch-{batch_no}"
        batch_parts = {
            k: v for k, v in base.parts.items() if k.startswith("batch-") and k != name
        }
        if len(batch_parts) >= merge_at:
            merged = self.stage(self.read_folders(batch_parts.values(), base.schema))
            other_parts = {k: v for k, v in base.parts.items() if k not in batch_parts}
            self.publish(
                Version(base.number + 1, base.schema, {**other_parts, merged: merged})
            )
        return self.append(rows, name)

    def report(self, rows: DataFrame, description: str, part: str = "all") -> int:
        """Append rows that need review, log a warning if there are any, and return their count."""
        observation = Observation()
        self.append(rows.observe(observation, F.count("*").alias("rows")), part)
        count = observation.get.get("rows", 0)
        if count:
            log.warning("%d %s; see %s", count, description, self.path)
        return count

    def stage(self, rows: DataFrame, *partition_by: str) -> str:
        """Write ``rows`` to a new, unpublished directory and return its relative path."""
        folder = f"data/{uuid.uuid4().hex}"
        writer = rows.write.partitionBy(*partition_by).options(**self._options)
        writer.save(f"{self.path}/{folder}", self._format)
        return folder

    def publish(self, version: Version) -> Version:
        """Commit ``version`` as the latest; raise ``FileExistsError`` if its number is taken."""
        manifest_json = json.dumps(
            {**vars(version), "schema": version.schema.jsonValue()}
        )
        self._folder.create_text(_version_file_path(version.number), manifest_json)
        return version

    def _latest_number(self) -> int:
        """Return the latest version number.

        Numbers are consecutive, so after an initial listing, newer versions are found by probing.
        """
        if not self._last_seen:
            name = self._folder.last_match("_versions/*.json")
            self._last_seen = int(name.removesuffix(".json")) if name else 0
        while self._folder.exists(_version_file_path(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen


def _version_file_path(number: int) -> str:
    return f"_versions/{number:010d}.json"
