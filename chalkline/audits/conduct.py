"""Audits that flag observations with a suspicious location, observer or frequency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays, files, geo
from chalkline.functions.documents import is_finished
from chalkline.functions.text import is_non_empty
from chalkline.operators.answers import leaf_fields, map_leaves
from chalkline.operators.joins import join_aggregate
from chalkline.operators.ordered import top_n_per_group
from chalkline.operators.places import place_ids, with_entity_point
from chalkline.operators.scores import VISIT_ORDER
from chalkline.operators.shape import filter_not_null, alias_columns
from chalkline.operators.users import postings
from chalkline.settings import SiteSettings
from chalkline.sources.tables import Tables
from chalkline.workspace import materialize_to_table


def observer_geo_compliance(
    spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()
) -> DataFrame:
    """Count each observer's finished submissions answered on site, off site or a mix of both."""
    tables = Tables(spark, data_dir)
    finished = tables.observations(answers=leaf_fields("gps_location")).filter(
        is_finished()
    )
    locations = F.array_distinct(
        map_leaves(lambda leaf, _position: leaf["gps_location"])
    )
    visits = filter_not_null(finished, "created_by").select(
        "entity_id",
        *alias_columns(
            user_id="created_by",
            points=F.array_compact(F.transform(locations, geo.point)),
        ),
    )
    nearby_points = F.filter(
        "points",
        lambda point: geo.distance_m("entity_point", point) <= site.geotag_radius_m,
    )
    has_coordinates = F.isnotnull("entity_point") & (F.array_size("points") > 0)
    visit_ratios = with_entity_point(visits, tables.read("entities")).select(
        "user_id",
        F.when(has_coordinates, F.size(nearby_points) / F.size("points")).alias(
            "share_near"
        ),
    )
    nearby_ratio = F.col("share_near")
    return visit_ratios.groupBy("user_id").agg(
        *alias_columns(
            submissions=F.count("*"),
            unchecked=F.count_if(nearby_ratio.isNull()),
            on_site=F.count_if(nearby_ratio == 1),
            off_site=F.count_if(nearby_ratio == 0),
            mixed=F.count_if((nearby_ratio > 0) & (nearby_ratio < 1)),
            on_site_rate=F.try_divide(
                F.count_if(nearby_ratio == 1), F.count(nearby_ratio)
            ),
        )
    )


def observer_jurisdiction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished observations of entities outside all of the observer's assigned places."""
    tables = Tables(spark, data_dir)
    join_keys = ["user_id", "entity_id"]
    finished = tables.observations().filter(is_finished())
    visits = finished.selectExpr("submission_id", "created_by AS user_id", "entity_id")
    user_postings = postings(tables.read("user_roles"), tables.names("roles"))
    assigned_places = user_postings.selectExpr(
        "user_id", "entity_id AS place_id", "true AS is_posted"
    ).distinct()
    hierarchy_ids = arrays.flatten_null_safe(
        F.array(F.array("entity_id"), "related_entities.entity_id")
    )
    entity_hierarchy = tables.entity_links().select(
        "entity_id", F.explode(hierarchy_ids).alias("place_id")
    )
    # Join the hierarchy first to limit fan-out: ancestors are few, but postings are unbounded.
    out_of_jurisdiction = (
        visits.select(join_keys)
        .distinct()
        .join(entity_hierarchy, "entity_id")
        .join(assigned_places, ["user_id", "place_id"], "left")
        .groupBy(join_keys)
        .agg(F.count("is_posted").alias("covering"))
        .filter("covering = 0")
    )
    posting_counts = assigned_places.groupBy("user_id").agg(
        F.count("*").alias("posted_entities")
    )
    flagged = visits.join(
        join_aggregate(out_of_jurisdiction, posting_counts, "user_id"), join_keys
    )
    return flagged.select("submission_id", *join_keys, "posted_entities")


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished observations duplicating an earlier one's answers, user, solution and entity.

    Submissions are compared by a SHA-256 digest of those fields, which avoids shuffling the
    answers and comparing duplicates pairwise.
    """

    def build_answer_struct(leaf: Column, position: Column) -> Column:
        return F.struct(
            *alias_columns(at=position, qid=leaf["qid"], value=leaf["value"])
        )

    key_columns = ("created_by", "solution_id", "entity_id")
    submissions = Tables(spark, data_dir).observations(
        answers=leaf_fields("qid", "value")
    )
    hash_inputs = filter_not_null(
        submissions, "completed_date", *key_columns
    ).withColumn("given", map_leaves(build_answer_struct))
    digest = F.unhex(F.sha2(F.to_json(F.struct(*key_columns, "given")), 256))
    digests = materialize_to_table(
        hash_inputs.select(
            *VISIT_ORDER, F.when(F.array_size("given") > 0, digest).alias("digest")
        )
    )
    groups = digests.groupBy("digest").agg(
        *alias_columns(
            original_id=F.min_by("submission_id", F.struct(*VISIT_ORDER)),
            group_size=F.count("*"),
        )
    )
    duplicates = join_aggregate(digests, groups.filter("group_size > 1"), "digest")
    return duplicates.filter("submission_id != original_id").select(
        "submission_id", "original_id", "group_size"
    )


def reused_evidence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evidence files reused across observed entities, with each file's first submission."""
    fields = leaf_fields("file_name.source_path")
    submissions = filter_not_null(
        Tables(spark, data_dir).observations(answers=fields), "entity_id"
    )
    paths = F.explode(F.array_distinct(files.get_attachment_paths("answers")))
    attachments = submissions.withColumn("source_path", paths).filter(
        is_non_empty("source_path")
    )
    oldest_first = F.struct(F.isnull("created_at"), "created_at", "submission_id")
    usage_stats = attachments.groupBy("source_path").agg(
        *alias_columns(
            entities=F.count_distinct("entity_id"),
            submissions=F.count("*"),
            users=F.count_distinct("created_by"),
            first_submission_id=F.min_by("submission_id", oldest_first),
        )
    )
    return usage_stats.filter("entities > 1")


def field_audit_sample(
    spark: SparkSession, data_dir: str, per_district: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample of finished observations for field audits, stratified by district.

    Rows are ranked by a hash of the seed and submission id, so the sample is deterministic for a
    given seed. `weight` is the number of submissions that each sampled row represents.
    """
    tables = Tables(spark, data_dir)
    districts = filter_not_null(
        place_ids(tables.entity_links(), "district"), "district_id"
    )
    finished = (
        tables.observations().filter(is_finished()).select("submission_id", "entity_id")
    )
    hashed = finished.withColumn("lot", F.xxhash64(F.lit(seed), "submission_id"))

    def sample_per_group(df: DataFrame, group_key: str) -> DataFrame:
        return top_n_per_group(
            df, [group_key], ["lot", "submission_id"], per_district, "draw_no"
        )

    # Sample per entity first to shrink the join: a district's top N is within its entities' top N.
    sampled = sample_per_group(
        sample_per_group(hashed, "entity_id").join(districts, "entity_id"),
        "district_id",
    )
    entity_counts = finished.groupBy("entity_id").count().join(districts, "entity_id")
    district_counts = entity_counts.groupBy("district_id").agg(
        F.sum("count").alias("population")
    )
    weight = F.col("population") / F.least("population", F.lit(per_district))
    return sampled.join(district_counts, "district_id").select(
        "submission_id", "district_id", "population", weight.alias("weight")
    )
