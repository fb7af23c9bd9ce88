"""Convert documents exported from the application database into input table rows.

Exports use camelCase keys, wrap IDs, timestamps and some numbers in Extended JSON such as
{"$oid": ...}, key answers by question, and store a matrix's instances in its `value`. Each table's
reader is derived from its declared schema.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from chalkline.functions.arrays import bind
from chalkline.functions.json_values import replace_numbers
from chalkline.functions.text import try_parse
from chalkline.functions.times import format_iso_micros
from chalkline.operators.answers import MATRIX
from chalkline.sources.schemas import table_schema
from chalkline.sources.tables import NAMED_COLLECTIONS

# Source keys that differ from the camelCase field name, keyed by "<parent>.<field>".
SOURCE_KEYS = {
    "observation_submissions.submission_id": "_id",
    "survey_submissions.submission_id": "_id",
    "projects.project_id": "_id",
    "tasks.task_id": "_id",
    "children.sub_task_id": "_id",
    "entities.entity_id": "_id",
    "entities.telemetry_entities": "telemetry_entities",
    "related_entities.entity_id": "_id",
    "observations.record_id": "_id",
    "surveys.record_id": "_id",
    "roles.record_id": "_id",
    "roles.name": "title",
    "solutions.solution_id": "_id",
    "solutions.solution_kind": "type",
    "questions.question_id": "_id",
    "programs.program_id": "_id",
    "criteria.criteria_id": "_id",
    "criteria.rubric_levels": "rubric",
    "criteria.improvement_projects": "improvement-projects",
    "improvement_projects.project_template_id": "_id",
    "sections.question_ids": "questions",
    "user_profiles.user_sub_type": "usersubtype",
    "user_profiles.school_name": "schoolname",
    "user_profiles.school_udise_code": "schooludisecode",
    "user_profiles.root_org_id": "rootorgid",
    "user_profiles.org_name": "orgname",
}

_WRAPPED_NUMBER = (
    r'\{"\$number[A-Za-z]+":"?(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"?\}'
)
_WRAPPED_STRING = r'\{"\$(?:oid|date|number[A-Za-z]+)":("[^"\\]*")\}'
_WRAPPED_MILLIS = r'\{"\$date":(-?[0-9]{1,15})\}'
_WRAPPED_SCALAR = r'\A(?:\{"\$(?:oid|date|number[A-Za-z]+)":)+"?([^"{}]*)"?\}+\z'


class Reading(NamedTuple):
    """The type used to parse a source value, and its conversion to the declared type."""

    source_type: DataType
    convert: Callable[[Column], Column]


def document_reader(collection: str) -> Reading:
    """Return the document reader for a table or one of the named collections."""
    table = "named_records" if collection in NAMED_COLLECTIONS else collection
    return _struct_reader(collection, table_schema(table))


def with_wrapped_fractions(line: Column) -> Column:
    """Wrap numbers such as 2.0 in Extended JSON so that parsing doesn't normalize them to 2."""
    return replace_numbers(line, r'{"\$numberDouble":"', '"}', integers=False)


def source_key(parent: str, field: str) -> str:
    first, *rest = field.split("_")
    return SOURCE_KEYS.get(
        f"{parent}.{field}", first + "".join(word.title() for word in rest)
    )


def _field_reader(name: str, data_type: DataType) -> Reading:
    match name, data_type:
        case "answers", ArrayType():
            return _map_values_reader(_answer_reader(data_type.elementType))
        case "rubric_levels", ArrayType():
            return _nested_reader(
                "levels",
                _map_values_reader(_struct_reader(name, data_type.elementType)),
            )
        case "question_ids", ArrayType():
            return _array_reader(
                _nested_reader("_id", Reading(StringType(), _parse_text))
            )
        case "value", _:
            return Reading(
                VariantType(),
                lambda value: bind(F.to_json(value), _normalize_json_value),
            )
        case _, StructType():
            return _struct_reader(name, data_type)
        case _, ArrayType():
            return _array_reader(_field_reader(name, data_type.elementType))
        case _, TimestampType():
            return Reading(StringType(), _parse_timestamp)
        case _, StringType():
            return Reading(StringType(), _parse_text)
    return Reading(
        StringType(), lambda source: try_parse(_parse_text(source), data_type)
    )


def _struct_reader(name: str, schema: StructType) -> Reading:
    field_readers = [
        (f.name, source_key(name, f.name), _field_reader(f.name, f.dataType))
        for f in schema
    ]

    def convert(source: Column) -> Column:
        fields = (
            reader.convert(source[key]).alias(field)
            for field, key, reader in field_readers
        )
        return F.when(source.isNotNull(), F.struct(*fields))

    source_type = StructType(
        [StructField(key, reader.source_type) for _, key, reader in field_readers]
    )
    return Reading(source_type, convert)


def _array_reader(element_reader: Reading) -> Reading:
    return Reading(
        ArrayType(element_reader.source_type),
        lambda items: F.transform(items, element_reader.convert),
    )


def _map_values_reader(value_reader: Reading) -> Reading:
    """Return a reader that converts a JSON object's values to an array, preserving source order."""
    source_type = MapType(StringType(), value_reader.source_type)
    return Reading(
        source_type,
        lambda items: F.transform(F.map_values(items), value_reader.convert),
    )


def _nested_reader(key: str, inner_reader: Reading) -> Reading:
    source_type = StructType([StructField(key, inner_reader.source_type)])
    return Reading(source_type, lambda parent: inner_reader.convert(parent[key]))


def _answer_reader(schema: StructType) -> Reading:
    """Read an answer as a string first, because parsing `value` depends on the response type."""
    base_reader = _struct_reader(
        "answers", StructType([field for field in schema if field.name != "instances"])
    )
    member_reader = _struct_reader(
        "instances", schema["instances"].dataType.elementType.elementType
    )
    instances_reader = _nested_reader(
        "value", _array_reader(_map_values_reader(member_reader))
    )

    def convert(text: Column) -> Column:
        def with_instances(answer: Column) -> Column:
            is_matrix = answer["response_type"].eqNullSafe(MATRIX)
            instances = instances_reader.convert(
                F.from_json(text, instances_reader.source_type)
            )
            answer = answer.withField("value", F.when(~is_matrix, answer["value"]))
            return answer.withField("instances", F.when(is_matrix, instances))

        return bind(
            bind(F.from_json(text, base_reader.source_type), base_reader.convert),
            with_instances,
        )

    return Reading(StringType(), convert)


def _parse_text(source: Column) -> Column:
    """Unwrap an Extended JSON scalar. Objects and arrays remain JSON, with values unwrapped."""
    unwrapped = _unwrap_extended_json(F.regexp_replace(source, _WRAPPED_SCALAR, "$1"))
    return F.when(source.contains('{"$'), unwrapped).otherwise(source)


def _unwrap_extended_json(text: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(text, _WRAPPED_NUMBER, "$1"), _WRAPPED_STRING, "$1"
    )


def _normalize_json_value(text: Column) -> Column:
    """Convert to plain JSON: numbers keep their formatting, and IDs and dates become strings."""

    def millis_to_iso(segment: Column) -> Column:
        millis = try_parse(F.regexp_extract(segment, _WRAPPED_MILLIS, 1), "long")
        quoted_iso = F.concat(
            F.lit('"'), format_iso_micros(F.timestamp_millis(millis)), F.lit('"')
        )
        return F.coalesce(
            F.regexp_replace(segment, F.lit(_WRAPPED_MILLIS), quoted_iso), segment
        )

    segments = F.transform(
        F.split(_unwrap_extended_json(text), f"(?={_WRAPPED_MILLIS})"), millis_to_iso
    )
    return F.when(text.contains('{"$'), F.array_join(segments, "")).otherwise(text)


def _parse_timestamp(source: Column) -> Column:
    """Parse an ISO 8601 string with an offset, or epoch milliseconds."""
    text = _parse_text(source)
    millis = F.when(text.rlike(r"\A-?[0-9]{1,15}\z"), text).cast("long")
    return F.coalesce(F.timestamp_millis(millis), text.try_cast("timestamp"))
