"""Audits for entity register and user profile errors that cause incorrect places in reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays
from chalkline.functions.json_values import parse_object_array
from chalkline.functions.text import blank_if_null, folded, is_non_empty
from chalkline.operators.places import PLACE_TYPES, entity_point, with_entity
from chalkline.operators.shape import alias_columns
from chalkline.operators.users import PROFILE_PLACES
from chalkline.sources.tables import Tables


def entity_register_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entity and failed hierarchy or location check.

    Fault codes are 'no_location' (schools only), 'no_telemetry', and a missing or multiple code
    for each standard ancestor type, such as 'no_block' or 'several_blocks' for a school's block.
    """
    entity_level = arrays.position(F.lit(list(PLACE_TYPES)), F.col("entity_type"))
    checks = {
        "no_location": (F.col("entity_type") == "school") & entity_point().isNull(),
        "no_telemetry": arrays.length(
            F.array_compact(parse_object_array("telemetry_entities"))
        )
        == 0,
    }
    for place_level, place_type in enumerate(PLACE_TYPES[:-1], start=1):
        is_ancestor_type = entity_level > place_level
        related_count = _count_related(place_type)
        checks[f"no_{place_type}"] = is_ancestor_type & (related_count == 0)
        checks[f"several_{place_type}s"] = is_ancestor_type & (related_count > 1)
    faults = F.array_compact(
        F.array(*(F.when(condition, fault) for fault, condition in checks.items()))
    )
    entities = Tables(spark, data_dir).entity_links()
    return entities.select("entity_id", "entity_type", F.explode(faults).alias("fault"))


def profile_place_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile fields that do not match the register entry for the user's school.

    Reports group by the exact profile value, so even a 'spelling' mismatch (case or surrounding
    spaces) splits a district into separate groups. The other findings are 'missing' and 'different'.
    """
    tables = Tables(spark, data_dir)
    fields = {
        column: field for column, field in PROFILE_PLACES.items() if field != "school"
    }
    profiles = tables.read("user_profiles").select(
        "user_id",
        *alias_columns(entity_id="school", profile=F.struct(*fields.values())),
    )
    field_pairs = [
        F.struct(
            *alias_columns(
                field=F.lit(field), in_profile=f"profile.{field}", in_register=column
            )
        )
        for column, field in fields.items()
    ]
    enriched = with_entity(profiles, tables.read("entities"))
    comparisons = enriched.select(
        "user_id", "entity_id", F.inline(F.array(*field_pairs))
    )
    profile_value = blank_if_null("in_profile")
    finding = (
        F.when(profile_value == "", "missing")
        .when(folded(profile_value) == folded("in_register"), "spelling")
        .otherwise("different")
    )
    mismatches = comparisons.filter(
        is_non_empty("in_register") & (profile_value != F.col("in_register"))
    )
    return mismatches.withColumn("finding", finding)


def _count_related(entity_type: str) -> Column:
    matching_entities = F.filter(
        "related_entities", lambda entity: entity["entity_type"] == entity_type
    )
    return arrays.length(
        F.array_distinct(F.array_compact(matching_entities["entity_id"]))
    )
