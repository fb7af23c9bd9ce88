"""Answer-level queries, each returning the answer key and one group of detail columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays, files
from chalkline.functions.documents import is_finished
from chalkline.operators import forms, rubric
from chalkline.operators.answers import LEAF_KEY, leaf_fields, leaves
from chalkline.operators.places import GEOTAG_COLUMNS, with_entity_point, with_geotag
from chalkline.operators.shape import alias_columns
from chalkline.operators.themes import last_placements
from chalkline.settings import SiteSettings
from chalkline.sources.tables import Tables


def answer_geo_validation(
    spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()
) -> DataFrame:
    """Check if each observation answer is within its entity's geotag radius (200 m by default)."""
    tables = Tables(spark, data_dir)
    submissions = tables.observations(answers=leaf_fields("gps_location"))
    answers = leaves(with_entity_point(submissions, tables.read("entities")))
    return with_geotag(answers, site.geotag_radius_m).select(*LEAF_KEY, *GEOTAG_COLUMNS)


def answer_question_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation answer's criterion, section and question sequence number."""
    tables = Tables(spark, data_dir)
    answers = leaves(
        tables.observations(
            answers=leaf_fields("qid", "criteria_id", "evidence_method")
        )
    )
    answers = forms.with_question(answers, tables.read("questions"))
    answers = forms.with_criterion(answers, tables.read("criteria"))
    return forms.with_form_layout(answers, tables.read("solutions")).select(
        *LEAF_KEY,
        "criteria_external_id",
        "criteria_name",
        "question_external_id",
        "section",
        forms.question_sequence().alias("question_sequence"),
    )


def survey_question_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey answer's question sequence number within its solution's first section."""
    tables = Tables(spark, data_dir)
    answers = leaves(tables.surveys(answers=leaf_fields("qid", "evidence_method")))
    answers = forms.with_question(answers, tables.read("questions"))
    answers = forms.with_form_layout(answers, tables.read("solutions"))
    return answers.withColumn("section", arrays.first("section_codes")).select(
        *LEAF_KEY,
        "section",
        "question_external_id",
        forms.question_sequence().alias("question_sequence"),
    )


def matrix_answer_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's matrix member answers with their parent matrix questions."""
    tables = Tables(spark, data_dir)
    fields = [*leaf_fields("qid", "evidence_method"), *forms.PARENT_FIELDS.values()]
    members = leaves(tables.observations(answers=fields), forms.PARENT_FIELDS).filter(
        "member_no > 0"
    )
    members = forms.with_question(members, tables.read("questions"), forms.PARENT)
    members = forms.with_criterion(members, tables.read("criteria"), forms.PARENT)
    sequence = forms.question_sequence(forms.PARENT)
    return forms.with_form_layout(members, tables.read("solutions")).select(
        *LEAF_KEY,
        "question_id",
        *alias_columns(
            parent_id="parent_question_id",
            parent_question=arrays.first("parent_question_texts"),
            parent_external_id="parent_question_external_id",
        ),
        "parent_criteria_id",
        "parent_criteria_external_id",
        "parent_criteria_name",
        "parent_section",
        sequence.alias("parent_sequence"),
    )


def answer_points_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored submission and answer scores, populated for points-scored solutions."""
    tables = Tables(spark, data_dir)
    fields = leaf_fields(
        "max_score",
        "score_achieved",
        "percentage_score",
        "points_based_score_in_parent",
    )
    submissions = forms.with_solution(
        tables.all_submissions(answers=fields), tables.read("solutions")
    )
    return leaves(submissions).select("source", *LEAF_KEY, *forms.points_columns())


def answer_evidence_links(
    spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()
) -> DataFrame:
    """Return the download links, file count and submission file total for each answer with files."""
    fields = leaf_fields("file_name.source_path")
    submissions = Tables(spark, data_dir).all_submissions(answers=fields)
    answers = leaves(
        submissions.withColumn("total_evidences", files.direct_total("answers"))
    )
    return answers.filter(F.array_size("file_name") > 0).select(
        "source",
        *LEAF_KEY,
        files.links(site.evidence_base_url, "file_name").alias("evidences"),
        arrays.length("file_name").alias("evidence_count"),
        "total_evidences",
    )


def answer_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished observation answer's domain and the submission's result for it."""
    tables = Tables(spark, data_dir)
    answers = leaves(
        tables.observations(answers=leaf_fields("criteria_id")).filter(is_finished())
    )
    enriched = rubric.with_domain(answers, last_placements(tables.read("solutions")))
    return enriched.select(*LEAF_KEY, "criteria_id", *rubric.DOMAIN_COLUMNS)


def answer_criteria_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished observation answer's criterion level, score and suggested project."""
    submissions = Tables(spark, data_dir).observations(
        answers=leaf_fields("criteria_id")
    )
    enriched = rubric.with_criterion_result(leaves(submissions.filter(is_finished())))
    return enriched.select(*LEAF_KEY, *rubric.RESULT_COLUMNS).withColumnRenamed(
        "level_label", "label"
    )
