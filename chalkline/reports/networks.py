"""Connected components of entities linked by shared observers or geographic proximity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.geo import to_ecef_m
from chalkline.operators.components import connected_components
from chalkline.operators.joins import join_aggregate
from chalkline.operators.places import entity_point, filter_schools
from chalkline.operators.proximity import find_neighbours
from chalkline.operators.shape import filter_not_null, alias_columns
from chalkline.settings import SiteSettings
from chalkline.sources.tables import Tables


def observer_entity_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observed entity to a network: a connected component linked by shared observers.

    Scores can be calibrated against each other only within a network.
    """
    finished = filter_not_null(
        Tables(spark, data_dir).observations(),
        "completed_date",
        "created_by",
        "entity_id",
    )
    visits = finished.select("created_by", "entity_id")
    # Pick one representative entity per observer and link the observer's other entities to it.
    representatives = visits.groupBy("created_by").agg(F.min("entity_id").alias("node"))
    edges = join_aggregate(visits.distinct(), representatives, "created_by").selectExpr(
        "entity_id AS a", "node AS b"
    )
    networks = connected_components(edges)
    observers_per_node = representatives.groupBy("node").count().join(networks, "node")
    observer_counts = observers_per_node.groupBy("component").agg(
        F.sum("count").alias("network_observers")
    )
    return join_aggregate(networks, observer_counts, "component").selectExpr(
        "node AS entity_id",
        "component AS network_id",
        "size AS network_entities",
        "network_observers",
    )


def school_geofence_groups(
    spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()
) -> DataFrame:
    """Group schools too close for the geotag check to distinguish, often duplicate registrations."""
    school_locations = filter_schools(Tables(spark, data_dir).read("entities")).select(
        *alias_columns(id="entity_id", at=entity_point())
    )
    points = filter_not_null(school_locations, "at").select("id", *to_ecef_m("at"))
    neighbour_counts, edges = find_neighbours(points, site.geotag_radius_m)
    groups = connected_components(edges).withColumnRenamed("node", "id")
    return neighbour_counts.join(groups, "id").selectExpr(
        "id AS entity_id", "neighbours", "component AS group_id", "size AS group_size"
    )
