"""Versioned outputs that each run overwrites at a stable path.

A run writes a new directory and then commits a versioned manifest that references it. Readers see
the previous output until the commit, a failed run has no effect, and no data is copied or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chalkline.storage import Storage
from chalkline.workspace import run_folder

CURRENT = "current"
_HOME = "_home"

# By default Spark truncates timestamps to milliseconds and writes them in the session time zone.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

Manifest = dict[str, Any]
Load = dict[str, Any]


class PublishedFolder:
    """A directory of immutable `loads/`, with manifests that track which loads are current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._storage = Storage(spark, path)

    def manifest(self) -> Manifest:
        """Return the latest manifest, or version 0 with no loads if nothing is published."""
        upper_bound = 1
        while self._is_published(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, key=lambda v: not self._is_published(v)
        )
        if version == 0:
            return {"version": 0, "loads": []}
        return json.loads(self._storage.read_text(self._manifest_path(version)))

    def exists(self) -> bool:
        return self._is_published(1)

    def superseded_folders(self) -> list[str]:
        """Return the paths of loads that are no longer current, for cleanup between runs."""
        current = {load["folder"] for load in self._published_manifest()["loads"]}
        folders = (
            f"loads/{name}" for name in self._storage.names_in(f"{self.path}/loads")
        )
        return [f"{self.path}/{folder}" for folder in folders if folder not in current]

    def _published_manifest(self) -> Manifest:
        manifest = self.manifest()
        if not manifest["loads"]:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return manifest

    def _new_load(self, base_manifest: Manifest) -> Load:
        version = base_manifest["version"] + 1
        return {
            "number": version,
            "folder": f"loads/{version:06d}-{uuid.uuid4().hex[:8]}",
        }

    def _load_path(self, load: Load) -> str:
        return f"{self.path}/{load['folder']}"

    def _publish(
        self, base_manifest: Manifest, loads: Sequence[Load], **metadata: Any
    ) -> None:
        """Commit `loads`. Fails if another job has published since `base_manifest` was read."""
        version = base_manifest["version"] + 1
        manifest_json = json.dumps({"version": version, "loads": loads, **metadata})
        staging_path = f"{self.path}/manifests/_{uuid.uuid4().hex}"
        self._storage.write_text(staging_path, manifest_json)
        self._storage.commit(staging_path, self._manifest_path(version))

    def _is_published(self, version: int) -> bool:
        return self._storage.exists(self._manifest_path(version))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:06d}.json"


class Export(PublishedFolder):
    """An output that each run fully overwrites, readable by any tool from the `current` directory.

    If the file system supports symlinks, `current` is a symlink that is swapped atomically.
    Otherwise the swap takes two renames, so `current` is briefly missing but never mixes loads.
    """

    def replace(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        if file_format == "json":
            options = {**JSON_TIME_OPTIONS, **options}
        self.repair()
        base_manifest = self.manifest()
        load = self._new_load(base_manifest)
        writer = (
            df.write.format(file_format).options(**options).partitionBy(*partition_by)
        )
        writer.save(self._load_path(load))
        schema = df.schema.jsonValue()
        self._publish(
            base_manifest, [load], format=file_format, options=options, schema=schema
        )
        self.repair()

    def folder(self) -> str:
        """Return the stable path of the current files."""
        return f"{self.path}/{CURRENT}"

    def repair(self) -> None:
        """Expose the published load at the stable path, completing any interrupted swap."""
        for load in self.manifest()["loads"]:
            if self._storage.has_links:
                self._storage.point(self.folder(), load["folder"])
            elif self._storage.exists(pending_path := self._load_path(load)):
                self._storage.write_text(f"{pending_path}/{_HOME}", load["folder"])
                if self._storage.exists(self.folder()):
                    original_folder = self._storage.read_text(
                        f"{self.folder()}/{_HOME}"
                    )
                    self._storage.commit(
                        self.folder(), f"{self.path}/{original_folder}"
                    )
                self._storage.commit(pending_path, self.folder())

    def read(self) -> DataFrame:
        manifest = self._published_manifest()
        load_path = self._load_path(manifest["loads"][0])
        return self.spark.read.load(
            load_path if self._storage.exists(load_path) else self.folder(),
            manifest["format"],
            StructType.fromJson(manifest["schema"]),
            **manifest["options"],
        )


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of output `name` under `output_dir`, defaulting to a new shared directory."""
    return f"{output_dir or run_folder(spark)}/{name}"


def publish_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the Parquet output `name` with `df` and return the published data."""
    export = Export(df.sparkSession, output_path(df.sparkSession, output_dir, name))
    export.replace(df)
    return export.read()
