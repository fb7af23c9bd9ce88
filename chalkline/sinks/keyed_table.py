"""A merge-on-read table that supports upserts and deletes without a full rewrite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.sinks.published import Load, Manifest, PublishedFolder

MAX_BROADCAST_CHANGE_BYTES = 8 * 1024 * 1024

_LOAD = "load_number"
_DELETED = "key_deleted"
_CLUSTERED_ROW_GROUP_BYTES = 16 * 1024 * 1024


class KeyedTable(PublishedFolder):
    """Resolves each key to its rows in the latest load containing it. Keys need not be unique.

    An upsert writes only a delta. Loads are compacted once there are more than `max_loads`, which
    keeps reads fast. A `clustered` table is sorted by key and written with Bloom filters, so
    point lookups scan only a few row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_loads: int = 50,
        clustered: bool = False,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.max_loads = max_loads
        self.clustered = clustered

    def replace(self, df: DataFrame) -> None:
        manifest = self.manifest()
        self._publish(
            manifest, [self._write(manifest, df)], schema=df.schema.jsonValue()
        )

    def upsert(self, df: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Delete the stored rows of every key in `df` or `deleted_keys`, and insert `df`."""
        manifest, schema = self.manifest(), df.schema
        if deleted_keys is not None:
            tombstones = deleted_keys.select(*self.key, F.lit(True).alias(_DELETED))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        load = self._write(manifest, df)
        if manifest["loads"] and self._read_loads([load], schema).isEmpty():
            return
        self._publish(manifest, [*manifest["loads"], load], schema=schema.jsonValue())
        if len(manifest["loads"]) >= self.max_loads:
            self._merge_loads(schema)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows, optionally projected to a `schema` that must include the key."""
        manifest = self._published_manifest()
        df = self._newest(
            manifest["loads"], schema or StructType.fromJson(manifest["schema"])
        )
        return df.filter(F.col(_DELETED).isNull()).drop(_DELETED)

    def _merge_loads(self, schema: StructType) -> None:
        """Compact the deltas, rewriting the base load only once they total at least its size."""
        manifest = self.manifest()
        base_load, *delta_loads = manifest["loads"]
        if sum(map(self._size_in_bytes, delta_loads)) >= self._size_in_bytes(base_load):
            self.replace(self.read())
        else:
            compacted_load = self._write(manifest, self._newest(delta_loads, schema))
            self._publish(
                manifest, [base_load, compacted_load], schema=manifest["schema"]
            )

    def _newest(self, loads: Sequence[Load], schema: StructType) -> DataFrame:
        """Return the rows and tombstones not superseded by a later load in `loads`."""
        df = self._read_loads(loads, schema)
        if len(loads) > 1:
            deltas = self._read_loads(loads[1:], schema)
            latest_loads = deltas.groupBy(*self.key).agg(
                F.max(_LOAD).alias("newest_load")
            )
            # Avoid an oversized broadcast: Spark greatly underestimates key size for wide rows.
            if sum(map(self._size_in_bytes, loads[1:])) > MAX_BROADCAST_CHANGE_BYTES:
                latest_loads = latest_loads.hint("shuffle_hash")
            key_conditions = [
                df[name].eqNullSafe(latest_loads[name]) for name in self.key
            ]
            df = df.join(
                latest_loads,
                [*key_conditions, df[_LOAD] < latest_loads["newest_load"]],
                "left_anti",
            )
        return df.drop(_LOAD)

    def _write(self, manifest: Manifest, df: DataFrame) -> Load:
        options = {}
        if self.clustered:
            df = df.repartitionByRange(*self.key).sortWithinPartitions(*self.key)
            options = {
                f"parquet.bloom.filter.enabled#{name}": "true" for name in self.key
            }
            options["parquet.block.size"] = str(_CLUSTERED_ROW_GROUP_BYTES)
        load = self._new_load(manifest)
        with_load_number = df.withColumn(_LOAD, F.lit(load["number"]))
        with_load_number.write.options(**options).parquet(self._load_path(load))
        return load

    def _read_loads(self, loads: Sequence[Load], schema: StructType) -> DataFrame:
        storage_schema = (
            StructType(list(schema)).add(_LOAD, "integer").add(_DELETED, "boolean")
        )
        return self.spark.read.schema(storage_schema).parquet(
            *map(self._load_path, loads)
        )

    def _size_in_bytes(self, load: Load) -> int:
        return self._storage.size_in_bytes(self._load_path(load))
