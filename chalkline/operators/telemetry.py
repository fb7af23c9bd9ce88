"""Parse the schemaless telemetry objects stored for each entity in the search index."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.json_values import parse_object_array
from chalkline.operators.shape import alias_columns

# Maps each place column to its source telemetry key.
PLACE_KEYS = {
    "state_name": "state_name",
    "district_name": "district_name",
    "block_name": "block_name",
    "cluster_name": "cluster_name",
    "school_name": "school_name",
    "school_id": "school_id",
    "school_external_id": "school_externalId",
}


def telemetry_objects(entities: DataFrame) -> DataFrame:
    """Return one row per object with `entity_id`, a 1-based `object_no` and a `members` map."""
    exploded = entities.select(
        "entity_id", F.posexplode(parse_object_array("telemetry_entities"))
    )
    return exploded.filter("col IS NOT NULL").selectExpr(
        "entity_id", "pos + 1 AS object_no", "col AS members"
    )


def member_columns(key_mapping: Mapping[str, str]) -> list[Column]:
    """Extract each mapped key from `members` as a column, which is null if the key is missing."""
    members = F.col("members")
    return alias_columns({column: members[key] for column, key in key_mapping.items()})
