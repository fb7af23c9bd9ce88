"""Queries that profile schemaless entity telemetry objects and conform them to a fixed schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.shape import alias_columns
from chalkline.operators.telemetry import PLACE_KEYS, member_columns, telemetry_objects
from chalkline.sources.tables import Tables

DECLARED_KEYS = {**PLACE_KEYS, "zone_name": "zone_name", "region_name": "region_name"}


def telemetry_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every telemetry key with its coverage and distinct value count."""
    objects = telemetry_objects(Tables(spark, data_dir).read("entities"))
    members = objects.select(
        "entity_id", F.explode("members").alias("key_name", "value")
    )
    inventory = members.groupBy("key_name").agg(
        *alias_columns(
            object_count=F.count("*"),
            entity_count=F.count_distinct("entity_id"),
            distinct_values=F.count_distinct("value"),
        )
    )
    total_objects = objects.agg(F.count("*")).scalar()
    return inventory.withColumn("missing_count", total_objects - F.col("object_count"))


def entity_telemetry_conform(
    spark: SparkSession, data_dir: str, keys: Mapping[str, str] = DECLARED_KEYS
) -> DataFrame:
    """Return one row per telemetry object, with a column per declared key and any dropped keys."""
    objects = telemetry_objects(Tables(spark, data_dir).read("entities"))
    dropped_keys = F.sort_array(
        F.array_except(F.map_keys("members"), F.lit(list(keys.values())))
    )
    return objects.select(
        "entity_id",
        "object_no",
        *member_columns(keys),
        dropped_keys.alias("dropped_keys")
    )
