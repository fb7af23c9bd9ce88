"""Question-level reports on the answers in finished submissions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays, files, json_values
from chalkline.functions.documents import is_finished
from chalkline.functions.text import blank_if_null, folded, is_non_empty
from chalkline.operators.answers import NUMERIC_TYPES, leaf_fields, leaves
from chalkline.operators.choices import selected_tokens, question_options
from chalkline.operators.forms import with_question
from chalkline.operators.joins import join_aggregate
from chalkline.operators.ordered import top_n_per_group, value_statistics
from chalkline.operators.places import place_ids
from chalkline.operators.shape import filter_not_null, alias_columns
from chalkline.settings import SiteSettings
from chalkline.sources.tables import Tables

_MAX_TRACKED_REPLIES = 750


def question_option_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count selections per option of each choice question, including options never selected.

    Answers are pre-aggregated by value, so each distinct value is parsed and matched once.
    """
    tables = Tables(spark, data_dir)
    options = question_options(tables.read("questions"))
    option_tokens = options.groupBy("question_id").agg(
        F.collect_set("token").alias("tokens")
    )
    answers = _read_finished_answers(tables, "value").join(
        option_tokens, "question_id", "left_semi"
    )
    value_counts = (
        answers.groupBy("question_id", "value")
        .count()
        .join(option_tokens, "question_id")
    )
    matched_tokens = F.array_intersect(selected_tokens("value"), "tokens")
    selections = value_counts.select(
        "question_id", "count", F.posexplode(matched_tokens).alias("index", "token")
    )
    # Count each answer only at its first match, so multi-select answers are not double-counted.
    per_token = selections.groupBy("question_id", "token").agg(
        *alias_columns(
            picked=F.sum("count"),
            answers=F.sum(F.when(F.col("index") == 0, F.col("count"))),
        )
    )
    per_question = per_token.groupBy("question_id").agg(
        F.map_from_entries(F.collect_list(F.struct("token", "picked"))).alias("picks"),
        F.sum("answers").alias("answered"),
    )
    option_counts = options.join(per_question, "question_id", "left").selectExpr(
        "question_id",
        "option_no",
        "option_label",
        "coalesce(picks[token], 0) AS picked",
        "coalesce(answered, 0) AS answered",
    )
    return option_counts.withColumn("share", F.try_divide("picked", "answered"))


def numeric_answer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for number and slider answers, and count non-numeric values."""
    answers = _read_finished_answers(Tables(spark, data_dir), "value")
    numeric_answers = answers.filter(
        F.col("response_type").isin(*NUMERIC_TYPES) & is_non_empty("question_id")
    )
    counts = numeric_answers.groupBy(
        "question_id", json_values.parse_number("value").alias("value")
    ).count()
    return value_statistics(counts, ["question_id"], {"median": 0.5}).selectExpr(
        "question_id",
        "values AS numeric_count",
        "nulls AS other_count",
        "least AS min_value",
        "greatest AS max_value",
        "mean AS mean_value",
        "median AS median_value",
        "stddev AS stddev_value",
    )


def question_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each question's skip rate and count its answers with remarks or files."""
    tables = Tables(spark, data_dir)
    count_aggs = {
        "leaves": F.count("*"),
        "skipped": F.count_if(json_values.is_blank("value")),
        "with_remarks": F.count_if(is_non_empty(F.trim("remarks"))),
        "with_files": F.count_if(F.array_size("file_name") > 0),
    }
    answers = _read_finished_answers(tables, "value", "remarks", "file_name.name")
    answer_counts = answers.groupBy("source", "question_id").agg(
        *alias_columns(count_aggs)
    )
    return (
        with_question(answer_counts, tables.read("questions"))
        .filter("question_known")
        .selectExpr(
            "source",
            "question_id",
            "question_external_id",
            *count_aggs,
            "skipped / leaves AS skip_rate",
        )
    )


def frequent_text_answers_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.025
) -> DataFrame:
    """Find candidate options: free-text replies with at least `min_share` of a question's total.

    Ignores case and surrounding spaces. Each task aggregates replies into a frequent-items sketch
    per question, so rare replies are never shuffled. The count error is below 0.5% of all replies.
    """
    answers = _read_finished_answers(Tables(spark, data_dir), "value")
    text_answers = answers.filter(
        (F.col("response_type") == "text") & is_non_empty("question_id")
    )
    replies = text_answers.select(
        "question_id", folded(json_values.parse_string("value")).alias("reply")
    )
    top_k = F.expr(
        f"approx_top_k(reply, {_MAX_TRACKED_REPLIES}, {_MAX_TRACKED_REPLIES})"
    )
    per_question = (
        replies.filter(is_non_empty("reply"))
        .groupBy("question_id")
        .agg(*alias_columns(commonest=top_k, replies=F.count("*")))
    )
    reply_counts = per_question.selectExpr(
        "question_id", "inline(commonest) AS (reply, occurrences)", "replies"
    )
    return reply_counts.filter(F.col("occurrences") >= F.col("replies") * min_share)


def survey_answer_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate answer labels for each pair of single-choice questions in a survey.

    Submissions with identical choices are aggregated first, and question pairs are generated
    only within a form.
    """

    def extract_choice(answer: Column) -> Column:
        label = arrays.first(answer["payload"]["labels"])
        is_valid = (
            (answer["response_type"] == "radio")
            & is_non_empty(answer["qid"])
            & is_non_empty(label)
        )
        return F.when(
            is_valid, F.struct(*alias_columns(question=answer["qid"], label=label))
        )

    surveys = Tables(spark, data_dir).surveys(
        answers=["qid", "response_type", "payload.labels"]
    )
    survey_choices = filter_not_null(
        surveys, "completed_date", "solution_id"
    ).withColumn("all", F.transform("answers", extract_choice))
    sorted_choices = F.sort_array(arrays.deduplicate_by_key("all", "question")).alias(
        "choices"
    )
    pattern_counts = survey_choices.groupBy("solution_id", sorted_choices).count()
    pairs = pattern_counts.selectExpr(
        "*", "posexplode(choices) AS (index, a)"
    ).selectExpr(
        "solution_id",
        "count",
        "a",
        "explode(slice(choices, index + 2, size(choices))) AS b",
    )
    pair_columns = alias_columns(
        question_a="a.question",
        question_b="b.question",
        label_a="a.label",
        label_b="b.label",
    )
    crosstab = pairs.groupBy("solution_id", *pair_columns).agg(
        F.sum("count").alias("submissions")
    )
    row_keys = ["solution_id", "question_a", "question_b", "label_a"]
    totals = crosstab.groupBy(row_keys).agg(F.sum("submissions").alias("total"))
    with_totals = join_aggregate(crosstab, totals, row_keys)
    return with_totals.withColumn(
        "share_of_a", F.col("submissions") / F.col("total")
    ).drop("total")


def latest_question_evidence(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = SiteSettings(),
    limit: int = 5,
) -> DataFrame:
    """List the latest distinct evidence files per observation question and state, for a gallery."""
    tables = Tables(spark, data_dir)
    fields = leaf_fields("qid", "file_name.source_path")
    answers = leaves(tables.observations(answers=fields).filter(is_finished()))
    attachments = answers.filter(is_non_empty("question_id")).withColumn(
        "path", F.explode("file_name.source_path")
    )
    with_state = filter_not_null(attachments, "path").join(
        place_ids(tables.entity_links(), "state"), "entity_id", "left"
    )
    newest_first = F.struct(
        (-F.unix_micros("completed_date")).alias("age"),
        "submission_id",
        "completed_date",
    )
    distinct_files = with_state.groupBy(
        "question_id", blank_if_null("state_id").alias("state_id"), "path"
    ).agg(F.min(newest_first).alias("use"))
    group_keys = ["question_id", "state_id"]
    return top_n_per_group(
        distinct_files, group_keys, ["use", "path"], limit, "file_rank"
    ).select(
        *group_keys,
        "file_rank",
        "use.submission_id",
        "use.completed_date",
        files.build_url(site.evidence_base_url, "path").alias("url"),
    )


def evidence_method_na_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each evidence method of a solution is marked as not applicable."""
    submissions = filter_not_null(Tables(spark, data_dir).observations(), "solution_id")
    na_methods = F.filter("evidences_status", lambda method: method["not_applicable"])[
        "name"
    ]
    methods = submissions.withColumn("marked", na_methods).withColumn(
        "method", F.explode(F.array_distinct("evidences_status.name"))
    )
    is_marked_na = F.array_contains("marked", F.col("method"))
    return (
        filter_not_null(methods, "method")
        .groupBy("solution_id", "method")
        .agg(
            *alias_columns(
                submissions=F.count("*"),
                marked_na=F.count_if(is_marked_na),
                entities_marked=F.count_distinct(
                    F.when(is_marked_na, F.col("entity_id"))
                ),
                na_rate=F.count_if(is_marked_na) / F.count("*"),
            )
        )
    )


def _read_finished_answers(tables: Tables, *fields: str) -> DataFrame:
    return leaves(
        tables.all_submissions(answers=leaf_fields("qid", *fields)).filter(
            is_finished()
        )
    )
