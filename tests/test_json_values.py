import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chalkline.functions import json_values
from tests.support.plain import INVALID_JSON, parse_json

# Synthetic inputs, most of them intentionally malformed.
JSON_EDGE_CASES = [
    *[
        None,
        "",
        " ",
        "3 x",
        '"a" b',
        '{"a":1} x',
        "1,2",
        "1]",
        "'a'",
        "NaN",
        "[Infinity]",
        "01",
        "[1,]",
    ],
    *[
        '"tab\there"',
        '"\\x"',
        '"open',
        "tru",
        "+1",
        ".5",
        "1.",
        "[",
        '{"a":}',
        "{a:1}",
        '"1"',
        '""',
    ],
    *[
        "1.50",
        "1e3",
        "-0",
        " 3 ",
        ' "a" ',
        "[ ]",
        '"\\u0020 "',
        '"\\t"',
        "0",
        "false",
        "[null]",
        " null",
    ],
    *[
        '{"a":1,"a":"x"}',
        '{"a":{"a":"inner"}}',
        '[1.0, "1", 1, [1], "a\\"b", "\\\\"]',
        "1" * 60,
    ],
    *[
        '{"a":"x"}',
        ' { "a" : "" } ',
        '{"a":"\\u0041"}',
        "[[1]],[2]",
        "[['a']]",
        '[["\t"]]',
        "[[1]",
    ],
    json.dumps("word " * 50_000 + '"\n'),
]

values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("ab"), children),
    max_leaves=5,
)
texts = st.builds(
    json.dumps, values, ensure_ascii=st.booleans(), indent=st.none() | st.just(1)
)
sliced_texts = st.builds(
    lambda text, text_slice: text[text_slice], texts, st.slices(12)
)


def assert_matches_python_parser(spark, samples):
    parsed_df = spark.createDataFrame(
        [(text,) for text in samples], "text string"
    ).select(
        "text",
        json_values.is_json("text"),
        json_values.to_plain_text("text"),
        json_values.is_blank("text"),
        json_values.scalar_token("text"),
        json_values.element_tokens("text"),
        json_values.get_string_field("text", "a"),
        json_values.to_single_line("text"),
    )
    for (
        text,
        is_valid,
        plain_text,
        is_blank,
        token,
        tokens,
        actual_field,
        line,
    ) in parsed_df.collect():
        value = parse_json(text)
        is_missing = value is INVALID_JSON or value is None
        assert is_valid == (value is not INVALID_JSON), text
        assert plain_text == (
            None if is_missing else value if isinstance(value, str) else text
        ), text
        assert is_blank == (
            is_missing
            or value == []
            or (isinstance(value, str) and not value.strip(" "))
        )
        assert token == expected_token(value), text
        assert (tokens is not None) == isinstance(value, list), text
        for actual_token, element in zip(
            tokens or [], value if tokens else [], strict=True
        ):
            assert expected_token(element) in (actual_token, None), text
        field_value = value.get("a") if isinstance(value, dict) else None
        assert actual_field == (
            field_value if isinstance(field_value, str) else None
        ), text
        assert "\n" not in line and json.loads(line) == (None if is_missing else value)


def expected_token(value):
    return {str: f'"{value}', int: str(value)}.get(type(value))


def test_edge_cases_match_python_parser(spark):
    assert_matches_python_parser(spark, JSON_EDGE_CASES)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(samples=st.lists(texts | sliced_texts, min_size=40, max_size=60))
def test_random_inputs_match_python_parser(spark, samples):
    assert_matches_python_parser(spark, samples)


def test_parse_object_preserves_key_order_and_keeps_last_duplicate_value(spark):
    map_col = json_values.parse_object(F.lit('{"z":"1","a":null,"z":"2","m":[1]}'))
    map_keys, map_values = (
        spark.range(1).select(F.map_keys(map_col), F.map_values(map_col)).first()
    )
    assert (map_keys, map_values) == (["z", "a", "m"], ["2", None, "[1]"])


def test_parse_object_array_preserves_number_formatting_in_flat_objects(spark):
    json_col = F.lit(
        '[{"a": 1.50, "b-2": -1e3, "c": "x 7\\"", "d": true, "e": null, "a": 2.50}, {}]'
    )
    (actual,) = spark.range(1).select(json_values.parse_object_array(json_col)).first()
    assert actual == [
        {"a": "2.50", "b-2": "-1e3", "c": 'x 7"', "d": "true", "e": None},
        {},
    ]


def test_element_tokens_distinguish_floats_from_integers(spark):
    (tokens,) = (
        spark.range(1)
        .select(json_values.element_tokens(F.lit('[1, 1.0, "1"]')))
        .first()
    )
    assert tokens == ["1", "1.0", '"1']


def test_parse_object_array_returns_null_for_non_object_elements(spark):
    json_col = F.lit('[{"a":"1"}, "{\\"a\\":\\"1\\"}", 3, null, [], {}]')
    (actual,) = spark.range(1).select(json_values.parse_object_array(json_col)).first()
    assert actual == [{"a": "1"}, None, None, None, None, {}]


def test_parse_object_array_preserves_nested_values_and_sibling_numbers_verbatim(spark):
    raw_fields = {
        "list": '["a", "]\\"",\n [1.50]]',
        "object": '{ "k": 1e3 }',
        "n": "1.50",
        "e": "1e3",
    }
    fields_json = ", ".join(f'"{key}": {value}' for key, value in raw_fields.items())
    json_col = F.lit(f'[[{{"x": 1}}], {{{fields_json}, "s": "{{1.0", "z": null}}]')
    (actual,) = spark.range(1).select(json_values.parse_object_array(json_col)).first()
    assert actual == [None, {**raw_fields, "s": "{1.0", "z": None}]
