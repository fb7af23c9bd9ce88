"""Serialize answer and evidence records as JSON messages for the report store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chalkline.functions import json_values
from chalkline.functions.text import try_parse
from chalkline.operators.places import PLACE_TYPES
from chalkline.operators.shape import alias_columns
from chalkline.plans.consumer_blanks import FLAGS, blank_rule_columns
from chalkline.settings import StreamSettings
from chalkline.sinks.batch_folder import BatchFolder

# Maps columns to the JSON keys that output topic consumers expect. Other columns keep their names.
MESSAGE_KEYS = {
    "message_id": "messageId",
    "answer_no": "answerNo",
    "instance_no": "instanceId",
    "member_no": "memberNo",
    "submission_number": "submissionNumber",
    "submission_title": "submissionTitle",
    "app_name": "appName",
    "created_by": "createdBy",
    "created_at": "createdAt",
    "updated_at": "updatedAt",
    "completed_date": "completedDate",
    "program_id": "programId",
    "program_external_id": "programExternalId",
    "program_name": "programName",
    "program_description": "programDescription",
    "is_a_private_program": "isAPrivateProgram",
    "solution_id": "solutionId",
    "solution_external_id": "solutionExternalId",
    "solution_name": "solutionName",
    "solution_description": "solutionDescription",
    "scoring_system": "scoringSystem",
    "observation_id": "observationId",
    "observation_name": "observationName",
    "survey_id": "surveyId",
    "survey_name": "surveyName",
    "entity_id": "entity",
    "entity_external_id": "entityExternalId",
    "entity_name": "entityName",
    "entity_type": "entityType",
    "entity_type_id": "entityTypeId",
    "school_types": "schoolTypes",
    "administration_types": "administrationTypes",
    **{f"{place_type}_id": place_type for place_type in PLACE_TYPES},
    **{f"{place_type}_name": f"{place_type}Name" for place_type in PLACE_TYPES},
    **{
        f"{place_type}_external_id": f"{place_type}ExternalId"
        for place_type in PLACE_TYPES
    },
    "other_places": "otherPlaces",
    **{
        f"user_{place_type}_name": f"user_{place_type}Name"
        for place_type in PLACE_TYPES
    },
    "user_school_id": "user_schoolId",
    "user_school_udise_code": "user_schoolUDISE_code",
    "question_id": "questionId",
    "question_external_id": "questionExternalId",
    "question_name": "questionName",
    "question_response_type": "questionResponseType",
    "question_sequence": "questionSequenceByEcm",
    "evidence_method": "questionECM",
    "question_answer": "questionAnswer",
    "answer_text": "questionAnswerText",
    "response_label": "questionResponseLabel",
    "number_label_json": "questionResponseLabel_number",
    "file_name": "fileName",
    "file_source_path": "fileSourcePath",
    "parent_id": "instanceParentId",
    "parent_external_id": "instanceParentExternalId",
    "parent_question": "instanceParentQuestion",
    "parent_response_type": "instanceParentResponsetype",
    "parent_section": "instanceParentSection",
    "parent_sequence": "instanceParentEcmSequence",
    "parent_criteria_id": "instanceParentCriteriaId",
    "parent_criteria_external_id": "instanceParentCriteriaExternalId",
    "parent_criteria_name": "instanceParentCriteriaName",
    "criteria_id": "criteriaId",
    "criteria_external_id": "criteriaExternalId",
    "criteria_name": "criteriaName",
    "criteria_description": "criteriaDescription",
    "criteria_level_report": "criteriaLevelReport",
    "criteria_score": "criteriaScore",
    "level_label": "label",
    "child_name": "childName",
    "child_type": "childType",
    "child_external_id": "childExternalid",
    "ancestor_name": "ancestorName",
    "domain_name": "domainName",
    "domain_external_id": "domainExternalId",
    "domain_level": "domainLevel",
    "domain_score": "domainScore",
    "imp_project_external_id": "imp_project_externalId",
    "total_score": "totalScore",
    "score_achieved": "scoreAchieved",
    "total_percentage": "totalpercentage",
    "max_score": "maxScore",
    "min_score": "minScore",
    "percentage_score": "percentageScore",
    "points_based_score_in_parent": "pointsBasedScoreInParent",
}
_INTERNAL_COLUMNS = ("answer_json", "context_json", "unforeseen_places", *FLAGS)
_UNRENAMED_RESPONSE_KEYS = ("section", "level", "remarks", "evidences")


@dataclass(frozen=True)
class MessageFormat:
    """JSON serialization format for the records of one `topic`.

    Missing values are written as null, or as '' if `blank_missing` is set. If `consumer_blanks` is
    set, answer message fields covered by `blank_rule_columns` follow those rules instead.
    """

    topic: str
    blank_missing: bool = False
    consumer_blanks: bool = False

    @classmethod
    def of(cls, topic: str, stream: StreamSettings) -> "MessageFormat":
        return cls(topic, stream.blank_missing, stream.consumer_blanks)

    def key(self, column: str) -> str:
        if column == "submission_id":
            return f"{self.topic}SubmissionId"
        return MESSAGE_KEYS.get(column, column)

    def message(self, columns: Sequence[str]) -> Column:
        """Serialize a record's columns as single-line JSON.

        In answer records, the answer keeps its JSON type, the instance is a number inside a matrix
        and '' otherwise, and only numeric answers have a number label. Single-line JSON can't keep
        line breaks or surrounding whitespace, so answers containing them are also written as text.
        """
        if "answer_json" not in columns:
            return self._object(columns)
        instance = F.col("instance_no")
        encoded_values = {
            "question_answer": json_values.to_single_line("answer_json"),
            "instance_no": F.when(instance > 0, instance.cast("string")).otherwise(
                '""'
            ),
            "number_label_json": F.col("number_label_json"),
            **self._ruled(columns),
        }
        if "question_answer" in columns:
            has_extra_whitespace = F.col("answer_json").rlike(r"\A\s|\s\z|[\r\n]")
            encoded_values["answer_text"] = F.when(
                has_extra_whitespace, json_values.encode_string("question_answer")
            )
        context = [F.col("context_json")] if "context_json" in columns else []
        return self._composed(columns, encoded_values, *context)

    def messages(self, records: DataFrame) -> DataFrame:
        """Return one message per record and ID in `message_ids`, as a `value` column for sinks."""
        payload = self.message(records.drop("message_ids").columns)
        encoded_df = records.select("message_ids", payload.alias("record"))
        # The lambda makes this explode emit rows one at a time instead of buffering all rows for
        # a submission.
        id_members = F.transform(
            "message_ids", lambda id_: self._member("message_id", id_.cast("string"))
        )
        exploded_df = encoded_df.select("record", F.explode(id_members).alias("id"))
        return exploded_df.select(
            _prepend_json_members(F.col("record"), F.col("id")).alias("value")
        )

    def encode_context(self, context: DataFrame) -> DataFrame:
        """Replace the context columns with their serialized message fragment, `context_json`."""
        columns = context.drop("submission_id").columns
        members = F.btrim(self._composed(columns, self._ruled(columns)), F.lit("{}"))
        return context.select(
            "submission_id", F.concat(members, F.lit(",")).alias("context_json")
        )

    def read(self, sink: BatchFolder, columns: str) -> DataFrame:
        """Deserialize the messages in `sink` using the DDL schema `columns`, and add `batch`."""
        schema = StructType.fromDDL(columns)
        projection = {field.name: f"`{self.key(field.name)}`" for field in schema}
        answer_text_key = self.key("answer_text")
        string_schema = ", ".join(
            f"{key} string" for key in (*projection.values(), answer_text_key)
        )
        messages = sink.read(string_schema, "json")
        if "question_answer" in projection:
            projection["question_answer"] = F.coalesce(
                answer_text_key, projection["question_answer"]
            )
        raw_df = messages.select(*alias_columns(projection), "batch")
        fields_to_parse = [field for field in schema if field.dataType != StringType()]
        records = raw_df.withColumns(
            {f.name: try_parse(f.name, f.dataType) for f in fields_to_parse}
        )
        return (
            records.fillna({"instance_no": 0})
            if "instance_no" in projection
            else records
        )

    def _ruled(self, columns: Sequence[str]) -> dict[str, Column]:
        rule_columns = blank_rule_columns(self.topic) if self.consumer_blanks else {}
        return {name: value for name, value in rule_columns.items() if name in columns}

    def _composed(
        self,
        columns: Sequence[str],
        encoded_values: dict[str, Column],
        *fragments: Column,
    ) -> Column:
        """Build a JSON object from `fragments`, extra places, `encoded_values` and other columns."""
        places = [_place_members(columns)] if "unforeseen_places" in columns else []
        members = [self._member(name, value) for name, value in encoded_values.items()]
        if self.consumer_blanks:
            # With the blank rules, codegen emits one method for the whole message that is too large
            # for the JVM to compile. An array filter makes Spark generate many small methods.
            members = [F.array_compact(F.array(*members))]
        remaining_columns = [
            name
            for name in columns
            if name not in (*encoded_values, *_INTERNAL_COLUMNS)
        ]
        return _prepend_json_members(
            self._object(remaining_columns), *fragments, *places, *members
        )

    def _object(self, columns: Sequence[str]) -> Column:
        template = (
            "coalesce(`{}`::variant, ''::variant)" if self.blank_missing else "`{}`"
        )
        fields = ", ".join(
            f"{template.format(column)} AS `{self.key(column)}`" for column in columns
        )
        return F.to_json(F.expr(f"struct({fields})"), {"ignoreNullFields": "false"})

    def _member(self, column: str, json_text: Column) -> Column:
        return F.concat(F.lit(f'"{self.key(column)}":'), json_text, F.lit(","))


def _prepend_json_members(json_object: Column, *members: Column) -> Column:
    """Prepend comma-terminated members to a JSON object, skipping nulls."""
    return F.concat_ws("", F.lit("{"), *members, F.ltrim(json_object, F.lit("{")))


def _place_members(context_columns: Sequence[str]) -> Column:
    """Serialize extra places using the standard key pattern: `zone`, `zoneName`, `zoneExternalId`.

    Place types whose keys would collide with a reserved message key, such as 'program', are skipped.
    """
    reserved_keys = {
        *MESSAGE_KEYS.values(),
        *_UNRENAMED_RESPONSE_KEYS,
        *context_columns,
    }
    reserved_types = {
        key.removesuffix(suffix)
        for key in reserved_keys
        for suffix in ("", "Name", "ExternalId")
    }
    reserved_pattern = rf"\A(?:{'|'.join(sorted(reserved_types))})\z"

    def encode_place(place: Column) -> Column:
        place_type = place["entity_type"]
        metadata = place["meta_information"]
        keys = F.array(
            place_type,
            F.concat(place_type, F.lit("Name")),
            F.concat(place_type, F.lit("ExternalId")),
        )
        values = F.array(place["entity_id"], metadata["name"], metadata["external_id"])
        fragment = F.btrim(F.to_json(F.map_from_arrays(keys, values)), F.lit("{}"))
        return F.when(
            ~place_type.rlike(reserved_pattern), F.concat(fragment, F.lit(","))
        )

    return F.transform("unforeseen_places", encode_place)
