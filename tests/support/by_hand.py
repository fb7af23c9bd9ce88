"""Row builders for test cases with manually computed expected results."""

from itertools import count

from tests.support.tables import utc

_id_counter = count(10_000)


def visit(completed: str | None = "2024-05-01", **fields: object) -> dict:
    """Build a submission row for solution 'f'. IDs increase in call order."""
    defaults = {"submission_id": f"s{next(_id_counter)}", "solution_id": "f"}
    return {
        **defaults,
        "completed_date": completed and utc(completed),
        **_with_timestamps(fields),
    }


def project(**fields: object) -> dict:
    return {
        "project_id": f"p{next(_id_counter)}",
        "user_id": "u",
        **_with_timestamps(fields),
    }


def entity(entity_id: str, entity_type: str = "school", **ids_by_type: str) -> dict:
    related = [
        {"entity_type": type_, "entity_id": id_} for type_, id_ in ids_by_type.items()
    ]
    return {
        "entity_id": entity_id,
        "entity_type": entity_type,
        "related_entities": related,
    }


def matrix(*members: dict, **fields: object) -> dict:
    return {
        "response_type": "matrix",
        "instances": [[member] for member in members],
        **fields,
    }


def files(*paths: str | None) -> list[dict]:
    return [{"source_path": path} for path in paths]


def rating(score: str | None, *template_ids: str | None, **fields: object) -> dict:
    projects = [{"project_template_id": template_id} for template_id in template_ids]
    return {
        "criteria_id": "c",
        "score": score,
        "improvement_projects": projects,
        **fields,
    }


def _with_timestamps(fields: dict) -> dict:
    timestamps = {
        name: utc(text)
        for name, text in fields.items()
        if name.endswith("_at") and text
    }
    return fields | timestamps
