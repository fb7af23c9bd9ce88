"""Query plan properties that matter on a cluster, checked with broadcast joins disabled."""

import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chalkline.audits.conduct import field_audit_sample
from chalkline.details.answers import answer_criteria_levels, answer_geo_validation
from chalkline.operators.joins import join_aggregate, filter_by_keys
from chalkline.plans import project_report
from chalkline.plans.answer_records import answer_messages
from chalkline.plans.backfill import (
    ANSWERS,
    all_answer_records,
    all_messages,
    observation_answer_backfill,
)
from chalkline.plans.lookups import Lookups
from chalkline.plans.message_format import MessageFormat
from chalkline.plans.observation_status import status_rows
from chalkline.plans.project_report import PROJECT_JOB
from chalkline.plans.submission_context import answer_context
from chalkline.settings import Settings, SiteSettings, StreamSettings
from chalkline.sinks.daily_table import DailyTable
from chalkline.sources.tables import Tables
from chalkline.streaming.announcements import deliveries
from tests.support.plans import final_plan
from tests.support.tables import utc

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "9999",
}
FORCE_SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def shuffle_keys(plan: str) -> list[str]:
    return sorted(
        re.sub(r"#\d+", "", keys)
        for keys in re.findall(r" Exchange hashpartitioning\((.*?), \d+\)", plan)
    )


def test_join_aggregate_splits_skewed_key(spark, set_conf):
    set_conf(FORCE_SKEW_JOIN_CONF)
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined = join_aggregate(df, df.groupBy("key").count(), "key")
    assert "skew=true" in final_plan(joined)


def test_status_job_uses_skew_join_for_shared_account(
    spark, set_conf, large_sample_dir
):
    set_conf(FORCE_SKEW_JOIN_CONF)
    tables = Tables(spark, large_sample_dir)
    account = tables.read("user_profiles").first().user_id
    creator = F.when(F.hash("submission_id") % 2 == 0, account).otherwise(
        F.col("created_by")
    )
    # AQE splits a skewed partition by map task, so the input needs several partitions.
    submissions = tables.observations().repartition(8).withColumn("created_by", creator)
    df = status_rows(submissions, Lookups(tables, "observation"), SiteSettings())
    plan = final_plan(df)
    assert re.search(r"Join\(skew=true\) \[user_id#\d+, app_name", plan)
    assert "answers" not in plan


def test_answer_context_uses_skew_joins_for_hot_user_and_entity_keys(
    spark, set_conf, large_sample_dir
):
    set_conf(FORCE_SKEW_JOIN_CONF)
    tables = Tables(spark, large_sample_dir)
    hot_keys = {
        "created_by": tables.read("user_profiles").first().user_id,
        "entity_id": tables.read("entities").first().entity_id,
    }
    is_hot = F.hash("submission_id") % 3 == 0
    skewed = {
        name: F.when(is_hot, key).otherwise(F.col(name))
        for name, key in hot_keys.items()
    }
    submissions = tables.observations().repartition(8).withColumns(skewed)
    plan = final_plan(
        answer_context(submissions, Lookups(tables, "observation"), SiteSettings())
    )
    assert hot_keys.keys() <= set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))


def test_exploded_project_rows_are_not_shuffled(
    spark, set_conf, sample_dir, tmp_path, monkeypatch
):
    def capture_plan(table, df):
        plans.append(final_plan(output_df := original_arranged(table, df)))
        return output_df

    set_conf(NO_BROADCAST_CONF)
    plans, original_arranged = [], DailyTable.arranged
    monkeypatch.setattr(DailyTable, "arranged", capture_plan)
    PROJECT_JOB.run(spark, Settings(sample_dir, str(tmp_path)))
    (plan,) = plans
    downstream, _, upstream = plan.rpartition("Generate explode")
    assert (
        "Exchange" not in downstream
        and upstream.count("Exchange rangepartitioning") == 1
    )
    assert shuffle_keys(plan) == ["user_id", "user_id"]


@pytest.mark.parametrize("count", [100, 400])
def test_exploded_project_rows_per_task_stay_bounded_as_table_grows(
    spark, make_tables, monkeypatch, count
):
    monkeypatch.setattr(project_report, "MAX_FLAT_BYTES_PER_TASK", 200 * 1024)
    tasks = [{"children": [{"sub_task_id": str(n)} for n in range(20)]}]
    projects = [
        {
            "project_id": str(n),
            "user_id": "u",
            "updated_at": utc("2024-03-05"),
            "tasks": tasks,
        }
        for n in range(count)
    ]
    tables = Tables(
        spark, make_tables(projects=projects, user_profiles=[{"user_id": "u"}])
    )
    df = PROJECT_JOB.build(tables.read("projects"), tables, SiteSettings())
    rows_per_task = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 20 * count and max(rows_per_task) <= 300


@pytest.mark.parametrize("topic", ["observation", "survey"])
def test_batch_shuffles_nested_answers_once(spark, set_conf, sample_dir, capsys, topic):
    tables = Tables(spark, sample_dir)
    submissions = tables.submissions(topic)
    messages = submissions.selectExpr(
        "submission_id", "xxhash64(submission_id) AS message_id"
    )
    deliver = partial(deliveries, messages)
    lookups = Lookups(tables, topic)
    answer_messages(
        submissions, deliver, lookups, SiteSettings(), MessageFormat(topic)
    ).explain("formatted")
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("answers#" in columns for columns in exchange_inputs) == 1


def test_non_key_columns_are_read_only_from_matching_files(spark, set_conf, tmp_path):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tables = Tables(spark, str(tmp_path))
    surveys = spark.range(10_000, 26_000).selectExpr(
        "concat('abc', id) AS submission_id", "md5(string(id)) AS created_by"
    )
    survey_table = tables.imported("survey_submissions")
    survey_table.replace(surveys)
    survey_table.upsert(surveys.filter("submission_id = 'abc10000'"))
    keys = surveys.filter("submission_id NOT BETWEEN 'abc10600' AND 'abc25399'").drop(
        "created_by"
    )

    # Synthetic corruption: give the middle files a column whose type doesn't match the schema.
    middle_files = sorted(tmp_path.glob("*/loads/000001-*/part-*"))[1:-1]
    for path in middle_files:
        ids = pq.read_table(path, columns=["submission_id", "load_number"])
        pq.write_table(ids.append_column("created_by", ids["load_number"]), path)
        path.with_name(f".{path.name}.crc").write_bytes(b"")

    assert (
        len(middle_files) == 6
        and len(filter_by_keys(tables.surveys(), keys).collect()) == 1200
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        tables.surveys().collect()


def test_unused_answer_fields_are_pruned(spark, set_conf, sample_dir):
    set_conf(NO_BROADCAST_CONF)
    (schema,) = re.findall(
        r"ReadSchema: (struct<submission_id.*)",
        final_plan(answer_geo_validation(spark, sample_dir)),
    )
    assert set(re.findall(r"(\w+):string", schema)) == {
        "submission_id",
        "entity_id",
        "response_type",
        "gps_location",
    }


def test_criteria_levels_avoid_shuffle_and_push_down_completion_filter(
    spark, sample_dir
):
    plan = final_plan(answer_criteria_levels(spark, sample_dir))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(completed_date)" in plan


def test_audit_sample_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial", final_plan(field_audit_sample(spark, sample_dir))
    )


def test_answer_records_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, sample_dir
):
    plan = final_plan(observation_answer_backfill(spark, sample_dir))
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("topic", ["observation", "survey"])
def test_answer_codegen_stays_under_jit_method_size_limit(
    spark, set_conf, sample_dir, capsys, topic
):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    tables = Tables(spark, sample_dir)
    all_answer_records(tables, topic, SiteSettings()).explain("codegen")
    all_messages(tables, topic, ANSWERS, SiteSettings()).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < 8000


@pytest.mark.parametrize("topic", ["observation", "survey"])
def test_consumer_blanks_codegen_stays_under_jit_method_size_limit(
    spark, set_conf, make_tables, capsys, topic
):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    tables = Tables(spark, make_tables())
    stream = StreamSettings(consumer_blanks=True)
    all_messages(tables, topic, ANSWERS, SiteSettings(), stream).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < 8000


@pytest.mark.parametrize("topic", ["observation", "survey"])
def test_nested_answers_are_never_broadcast(spark, sample_dir, capsys, topic):
    tables = Tables(spark, sample_dir)
    all_answer_records(tables, topic, SiteSettings()).explain("formatted")
    all_messages(tables, topic, ANSWERS, SiteSettings()).explain("formatted")
    broadcasts = re.findall(
        r"BroadcastExchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert broadcasts and not any("answers#" in columns for columns in broadcasts)


def test_key_filter_is_pushed_down_to_imported_table_after_upsert(
    spark, set_conf, sample_dir, tmp_path
):
    set_conf(NO_BROADCAST_CONF)
    surveys = Tables(spark, sample_dir).surveys()
    tables = Tables(spark, str(tmp_path))
    updates = surveys.orderBy("submission_id").limit(2)
    tables.imported("survey_submissions").replace(surveys)
    tables.imported("survey_submissions").upsert(updates)
    filtered = filter_by_keys(
        tables.surveys(answers=["qid"]), updates.select("submission_id")
    )
    (scan,) = [
        line for line in final_plan(filtered).splitlines() if "answers:array" in line
    ]
    assert "In(submission_id" in scan and "answers:array<struct<qid:string>>" in scan
    assert filtered.count() == 2
