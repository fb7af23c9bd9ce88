"""Entity place hierarchy, coordinates, and geotag validation of answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions import arrays, built_once, geo
from chalkline.functions.text import blank_if_null, is_non_empty

PLACE_TYPES = ("state", "district", "block", "cluster", "school")

_PLACE_FIELDS = {
    "id": "entity_id",
    "name": "meta_information.name",
    "external_id": "meta_information.external_id",
}
PLACE_COLUMNS = tuple(
    f"{place_type}_{field}" for place_type in PLACE_TYPES for field in _PLACE_FIELDS
)
GEOTAG_COLUMNS = ("location_validated_with_geotag", "distance_in_meters")

_SELF_PLACE_EXPR = """struct(
    entity_id, entity_type,
    struct(meta_information.name, meta_information.id, meta_information.external_id)
        AS meta_information)"""


def place_ids(entities: DataFrame, place_type: str) -> DataFrame:
    """Return `entity_id` and `<place_type>_id` for each entity.

    Uses the last related entity of that type, falling back to the entity itself if its type matches.
    """
    self_id = F.when(F.col("entity_type") == place_type, F.array("entity_id"))
    related_ids = F.filter(
        "related_entities", lambda place: place["entity_type"] == place_type
    )["entity_id"]
    place_id = arrays.last(arrays.flatten_null_safe(F.array(self_id, related_ids)))
    return entities.select("entity_id", place_id.alias(f"{place_type}_id"))


def filter_schools(entities: DataFrame) -> DataFrame:
    return entities.filter(F.col("entity_type") == "school")


def with_places(entities: DataFrame) -> DataFrame:
    """Add a struct column for each standard place type, named after the type."""
    return entities.withColumns(_standard_place_columns())


def with_entity(df: DataFrame, entities: DataFrame) -> DataFrame:
    """Left join `PLACE_COLUMNS` and any non-standard places on `entity_id`.

    Non-standard place types need no schema change: `other_places` lists them as 'type=name', and
    `unforeseen_places` holds the full structs.
    """

    def format_label(place: Column) -> Column:
        name = blank_if_null(place["meta_information"]["name"])
        return F.concat_ws("=", place["entity_type"], name)

    entity_places = with_places(
        entities.withColumn("unforeseen_places", _nonstandard_places())
    ).select(
        "entity_id",
        *(
            F.expr(f"{place_type}.{path} AS {place_type}_{field}")
            for place_type in PLACE_TYPES
            for field, path in _PLACE_FIELDS.items()
        ),
        F.sort_array(F.transform("unforeseen_places", format_label)).alias(
            "other_places"
        ),
        "unforeseen_places",
    )
    joined = df.join(entity_places, "entity_id", "left")
    return joined.withColumn("other_places", F.coalesce("other_places", F.array()))


@built_once
def entity_point() -> Column:
    return geo.point("meta_information.gps_location")


def with_entity_point(df: DataFrame, entities: DataFrame) -> DataFrame:
    entity_points = entities.select("entity_id", entity_point().alias("entity_point"))
    return df.join(entity_points, "entity_id", "left")


def with_geotag(leaves: DataFrame, radius_m: float) -> DataFrame:
    """Add the geotag status and the `entity_point` to `gps_location` distance in whole metres."""
    for name, column in _distance_columns().items():
        leaves = leaves.withColumn(name, column)
    status = (
        F.when(F.isnull("entity_point"), geo.NO_ENTITY_LOCATION)
        .when(F.isnull("answer_point"), geo.NO_ANSWER_LOCATION)
        .when(F.col("distance") <= radius_m, geo.VERIFIED)
        .otherwise(geo.NOT_VERIFIED)
    )
    geotag_columns = dict(
        zip(GEOTAG_COLUMNS, (status, F.floor("distance")), strict=True)
    )
    return leaves.withColumns(geotag_columns).drop(*_distance_columns())


@built_once
def _distance_columns() -> dict[str, Column]:
    """Return the distance calculation as separate columns, since each reuses the previous one."""
    return {
        "degrees": geo.degrees("gps_location"),
        "answer_point": geo.point_at("degrees"),
        "distance": geo.distance_m("entity_point", "answer_point"),
    }


@built_once
def _standard_place_columns() -> dict[str, Column]:
    def resolve_place(place_type: str) -> Column:
        related = arrays.find_last_by_field(
            "related_entities", "entity_type", F.lit(place_type)
        )
        return F.coalesce(
            related,
            F.when(F.col("entity_type") == place_type, F.expr(_SELF_PLACE_EXPR)),
        )

    return {place_type: resolve_place(place_type) for place_type in PLACE_TYPES}


@built_once
def _nonstandard_places() -> Column:
    def is_nonstandard(place: Column) -> Column:
        return is_non_empty(place["entity_type"]) & ~place["entity_type"].isin(
            *PLACE_TYPES
        )

    all_places = arrays.flatten_null_safe(
        F.array(F.array(F.expr(_SELF_PLACE_EXPR)), "related_entities")
    )
    return arrays.bind(
        F.filter(all_places, is_nonstandard),
        lambda places: arrays.deduplicate_by_key(places, "entity_type"),
    )
