"""Tests for the corpus reports and pipeline on sample and edge-case tables."""

import hashlib
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target

import corpus_pipeline
from chalkline import llm
from chalkline.catalog import discover_queries
from chalkline.expected import build_expected_sql, get_sql_path
from chalkline.llm import queries
from chalkline.llm.frames import read_table
from chalkline.workspace import materialize_to_table
from tests.llm import brute_force
from tests.llm.corpus import generate_text
from tests.support.compare import assert_same_rows, duckdb_rows, collect_rows
from tests.support.tables import read_rows

QUERIES = discover_queries(llm) | {"pipeline": corpus_pipeline.run}
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_path(query).exists()
]
TABLES = ("documents", "labels", "benchmark", "pages")

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = """key row use uses words lines size entry slot epoch taken pii score kept listed count
    node root content variant spans payload digest original languages n_tokens toxic length _"""


def with_invalid_bytes(documents: pa.Table) -> pa.Table:
    """Inject invalid UTF-8 by dropping the second byte of every "é"."""
    corrupted = pc.replace_substring(
        documents["text"].cast(pa.binary()), "é".encode(), b"\xc3"
    )
    return documents.set_column(1, "text", corrupted.combine_chunks().view(pa.string()))


@pytest.fixture(scope="module")
def awkward_dir(sample_dir, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("awkward")
    for table in TABLES:
        sample = pq.read_table(f"{sample_dir}/{table}.parquet")[:120]
        rows = sample.to_pylist()
        rows += [
            {**row, name: None}
            for name in sample.column_names
            for row in rng.sample(rows, 3)
        ]
        rows += [*rows[:5], dict.fromkeys(sample.column_names)]
        if table == "documents":
            rows += [
                {**rows[6], "text": ""},
                {**rows[7], "text": generate_text(rng, 60_000)},
            ]
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        if table == "documents":
            edge_cases = with_invalid_bytes(edge_cases)
        for name in sorted(
            {*CONFLICTING_COLUMN_NAMES.split(), "toxic_spans", "a.b"}
            - {*sample.column_names}
        ):
            edge_cases = edge_cases.append_column(name, pa.array(["extra"] * len(rows)))
        pq.write_table(edge_cases, data_dir / f"{table}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-rows")
    for table in TABLES:
        empty = pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table()
        pq.write_table(empty, data_dir / f"{table}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, sample_dir, awkward_dir, no_rows_dir):
    """Run all queries concurrently, since no single query saturates the cores on small tables."""

    @inheritable_thread_target(spark)
    def run_query(name: str, data_dir: str) -> list[dict]:
        return collect_rows(QUERIES[name](spark, data_dir))

    data_dirs = (awkward_dir, sample_dir, no_rows_dir)
    with ThreadPoolExecutor(6) as pool:
        futures = {
            (name, data_dir): pool.submit(run_query, name, data_dir)
            for name in [*QUERIES][::-1]
            for data_dir in data_dirs
        }
    return lambda name, data_dir: futures[name, data_dir].result()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(results, no_rows_dir, name):
    assert results(name, no_rows_dir) == []


@pytest.mark.parametrize("name", discover_queries(llm))
def test_returns_one_result_per_edge_case_row(results, awkward_dir, name):
    table, key = (
        ("pages", "page_id")
        if name == "archive_round_trip"
        else ("documents", "doc_id")
    )
    rows = results(name, awkward_dir)
    input_keys = pq.read_table(f"{awkward_dir}/{table}.parquet")[key].to_pylist()
    assert Counter(row[key] for row in rows) == Counter(input_keys)
    nullable_columns = {key, "component_id", "distance", "refers_to"}
    assert all(
        value is not None or column in nullable_columns
        for row in rows
        for column, value in row.items()
    )


def test_pipeline_preserves_extra_columns(results, awkward_dir):
    rows = results("pipeline", awkward_dir)
    passthrough_columns = {*CONFLICTING_COLUMN_NAMES.split(), "a.b"} - {
        "slot",
        "epoch",
        "taken",
    }
    assert len(rows) > 100 and all(
        row[name] == "extra" for row in rows for name in passthrough_columns
    )
    assert all(row["taken"] == len(brute_force.words(row["text"])) for row in rows)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, sample_dir, name):
    expected = duckdb_rows(build_expected_sql(QUERIES[name]), sample_dir, TABLES)
    assert_same_rows(results(name, sample_dir), expected)


def test_pii_digests_match_reference_patterns(results, sample_dir, texts):
    for row in results("personal_data_report", sample_dir):
        spans = brute_force.base_spans(texts[row["doc_id"]])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == sha256(serialized.encode()) and row[
            "spans"
        ].startswith(serialized)
        assert all(
            row[f"n_{kind}"] == serialized.count(kind)
            for kind in brute_force.PII_PATTERNS
        )


def test_repeated_passage_digests_match_brute_force(results, sample_dir, texts):
    expected = brute_force.remove_repeated_spans(texts, 100)
    for doc_id, *actual in map(
        dict.values, results("repeated_passage_report", sample_dir)
    ):
        (removed_spans, remaining), n_bytes = expected[doc_id], len(
            texts[doc_id].encode()
        )
        assert actual == [
            n_bytes,
            n_bytes - len(remaining),
            len(removed_spans),
            sha256(remaining),
        ]


def test_quality_predictions_match_labels(results, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    eligible_rows = [
        row for row in results("quality_report", sample_dir) if not row["base_failed"]
    ]
    assert (
        np.mean(
            [
                row["kept"] == labels[row["doc_id"]]
                for row in eligible_rows
                if row["doc_id"] in labels
            ]
        )
        > 0.98
    )


def test_flags_held_out_toxic_documents(spark, large_sample_dir):
    scored_df = queries.toxicity_report(spark, large_sample_dir).filter("held_out")
    labelled_df = scored_df.join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_predicts_language_of_held_out_documents(results, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    held_out = [
        row for row in results("language_report", sample_dir) if row["held_out"]
    ]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(
    spark, results, sample_dir, tmp_path
):
    held_out_ids = {
        row["doc_id"]
        for row in results("language_report", sample_dir)
        if row["held_out"]
    }
    for table, overrides in (("documents", {"lang": "xx"}), ("labels", {"toxic": 1})):
        rows = [
            row | overrides if row["doc_id"] in held_out_ids else row
            for row in read_rows(sample_dir, table)
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")
    for name in ("language_report", "toxicity_report"):
        assert_same_rows(
            collect_rows(QUERIES[name](spark, str(tmp_path))), results(name, sample_dir)
        )


def test_each_pipeline_stage_transforms_previous_stage_output(
    spark, results, sample_dir, texts
):
    docs_df = read_table(spark, sample_dir, "documents")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_to_table(stage(spark, docs_df, sample_dir))
        stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
        assert docs_df.dtypes == input_dtypes
    filtered, deduplicated, decontaminated, masked = stage_outputs

    quality_rows = results("quality_report", sample_dir)
    assert filtered == {
        row["doc_id"]: texts[row["doc_id"]] for row in quality_rows if row["kept"]
    }
    assert deduplicated.keys() == {
        *brute_force.near_duplicate_components(filtered, 5).values()
    }
    items = [tuple(row.values()) for row in read_rows(sample_dir, "benchmark")]
    overlap = brute_force.benchmark_overlap(deduplicated, items)
    assert decontaminated == {
        i: texts[i]
        for i, (n_words, n_hit, _) in overlap.items()
        if 20 * n_hit < n_words
    }
    assert (
        len(texts)
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        == len(masked)
    )
    assert any(map(brute_force.base_spans, decontaminated.values()))
    assert not any(map(brute_force.base_spans, masked.values()))

    mixed_rows = results("pipeline", sample_dir)
    total_words = sum(len(brute_force.words(text)) for text in masked.values())
    assert sum(row["taken"] for row in mixed_rows) == pytest.approx(
        1.5 * total_words, abs=10
    )
    assert all(masked[row["doc_id"]].startswith(row["text"]) for row in mixed_rows)
