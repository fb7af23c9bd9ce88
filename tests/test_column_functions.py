from datetime import date

import pytest
from pyspark.sql import functions as F

from chalkline.functions import arrays, files, times
from chalkline.functions.documents import methods_marked_not_applicable
from chalkline.functions.numbers import finite_or_null
from chalkline.functions.text import flag_to_string, folded
from tests.support.tables import utc


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], schema)
        return [result for (result,) in df.select(column).collect()]

    return evaluate_column


def test_time_functions_use_utc_across_dst_transitions(evaluate):
    iso_times = [
        "2024-03-10T02:30:00.120000",
        "2024-11-03T06:30:00",
        "1969-12-31T23:59:59.999999",
    ]
    timestamps = [*map(utc, iso_times), None]
    column = F.struct(
        times.format_iso_micros("t"),
        times.format_iso_seconds("t"),
        times.utc_day("t"),
        times.utc_quarter("t"),
    )
    assert [tuple(row) for row in evaluate(column, "t timestamp", timestamps)] == [
        (
            "2024-03-10T02:30:00.120000Z",
            "2024-03-10T02:30:00.000Z",
            date(2024, 3, 10),
            date(2024, 1, 1),
        ),
        (
            "2024-11-03T06:30:00Z",
            "2024-11-03T06:30:00.000Z",
            date(2024, 11, 3),
            date(2024, 10, 1),
        ),
        (
            "1969-12-31T23:59:59.999999Z",
            "1969-12-31T23:59:59.000Z",
            date(1969, 12, 31),
            date(1969, 10, 1),
        ),
        (None, None, None, None),
    ]


def test_deduplicate_by_key_keeps_last_in_order_and_drops_null_keys(evaluate):
    inputs = [[("a", 1), None, ("b", 2), (None, 3), ("a", 4)], [], None]
    actual = evaluate(
        arrays.deduplicate_by_key("items", "k")["n"],
        "items array<struct<k string, n int>>",
        inputs,
    )
    assert actual == [[2, 4], [], None]


def test_array_helpers_handle_empty_and_null_arrays(evaluate):
    columns = (
        arrays.first("a"),
        arrays.last("a"),
        arrays.length("a"),
        arrays.position("a", F.lit(7)),
    )
    actual = evaluate(F.struct(*columns), "a array<int>", [[None, 7, 7, 8], [], None])
    assert [tuple(row) for row in actual] == [
        (None, 8, 4, 2),
        (None, None, 0, None),
        (None, None, 0, None),
    ]


def test_direct_nested_and_legacy_file_counts(evaluate):
    schema = "answers array<struct<file_name array<int>, instance_file_name array<array<int>>>>"
    answers = [([1, 2], None), (None, [[1], None, [2, 3]]), ([], [[9]]), ([4], None)]
    totals = F.array(
        files.direct_total("answers"),
        files.count_nested_files("answers"),
        files.legacy_total("answers"),
    )
    assert evaluate(totals, schema, [answers, None]) == [[3, 6, 1], [0, 0, 0]]


def test_links_skip_files_with_null_path(evaluate):
    inputs = [[("a",), (None,), None, ("",)], [(None,)]]
    actual = evaluate(
        files.links("u/", "f"), "f array<struct<source_path string>>", inputs
    )
    assert actual == ["u/a , u/", ""]


def test_get_extension_uses_only_the_file_name(evaluate):
    paths = ["a/b.JPG", "a.d/b", "c.tar.gz", "d."]
    assert evaluate(files.get_extension("p"), "p string", paths) == [
        "jpg",
        "",
        "gz",
        "",
    ]


def test_methods_marked_not_applicable(evaluate):
    schema = "evidences_status array<struct<name string, not_applicable boolean>>"
    inputs = [
        [("A", True), ("B", None), None, ("C", True)],
        [(None, False)],
        [(None, True)],
        None,
    ]
    assert evaluate(methods_marked_not_applicable(), schema, inputs) == [
        "A;C;",
        "",
        None,
        None,
    ]


def test_flag_text_and_number_normalization(evaluate):
    assert evaluate(flag_to_string("b"), "b boolean", [True, False, None]) == [
        "true",
        "false",
        "false",
    ]
    assert evaluate(folded("t"), "t string", ["  ÉLAN  X ", "\tA"]) == [
        "élan  x",
        "\ta",
    ]
    numbers = [1.5, float("nan"), float("inf"), float("-inf")]
    assert evaluate(finite_or_null("n"), "n double", numbers) == [1.5, None, None, None]
