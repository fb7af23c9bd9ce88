"""Missing-value rules for legacy consumers of answer messages: '', null or an omitted key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.json_values import encode_value
from chalkline.operators.forms import POINTS_COLUMNS
from chalkline.sources.tables import OBSERVATION

# Helper columns needed by the rules. They are never serialized as message keys.
FLAGS = ("may_have_points", "program_is_unknown")

_MATRIX_COLUMNS = (
    "instance_no",
    "parent_id",
    "parent_question",
    "parent_response_type",
    "parent_external_id",
    "parent_sequence",
)
_BLANK_IN_OBSERVATIONS = (
    "school_types",
    "administration_types",
    "criteria_level_report",
    "distance_in_meters",
)


def blank_rule_columns(topic: str) -> dict[str, Column]:
    """Map each column with a rule to its JSON-encoded value, or to null when its key is omitted."""
    always_false = F.lit(False)

    def encode_field(
        name: str, blank_when: Column = always_false, omit_when: Column = always_false
    ) -> Column:
        return F.when(
            ~omit_when, F.when(blank_when, '""').otherwise(encode_value(name))
        )

    may_have_points, program_is_unknown = map(F.col, FLAGS)
    columns = {
        name: encode_field(name) for name in ("program_id", "program_external_id")
    }
    columns["program_name"] = encode_field("program_name", omit_when=program_is_unknown)
    for name in POINTS_COLUMNS:
        columns[name] = encode_field(
            name, F.isnull(name), omit_when=F.isnull(name) & ~may_have_points
        )
    for name in _MATRIX_COLUMNS:
        columns[name] = encode_field(name, blank_when=F.col("instance_no") == 0)
    for name in ("evidences", "evidence_count"):
        columns[name] = encode_field(name, omit_when=F.isnull(name))
    if topic == OBSERVATION:
        program_is_incomplete = F.isnull("program_name") | F.isnull(
            "program_description"
        )
        for name in ("program_name", "program_description"):
            columns[name] = encode_field(
                name, program_is_incomplete, omit_when=program_is_unknown
            )
        for name in _BLANK_IN_OBSERVATIONS:
            columns[name] = encode_field(name, blank_when=F.isnull(name))
    return columns
