"""Tests for question and form reports against hand-calculated results."""

from chalkline.reports import questions as reports
from chalkline.reports.forms import form_completeness
from tests.support.by_hand import files, matrix, visit
from tests.support.tables import make_answer


def test_option_distribution_counts_each_matching_option_once_per_answer(result_of):
    answers = [make_answer("q", value) for value in (["R1", "R1", 1], 1, "1", "r1", "")]
    options = [{"value": value} for value in ('"R1"', "1", '"R1"', '"R2"')]
    assert result_of(
        reports.question_option_distribution,
        "question_id option_no picked answered share",
        observation_submissions=[
            visit(answers=answers[:1]),
            visit(None, answers=answers),
        ],
        survey_submissions=[visit(answers=answers[1:])],
        questions=[
            {"question_id": "q", "options": options},
            {"question_id": "z", "options": options[:1]},
        ],
    ) == [
        ("q", 1, 1, 2, 0.5),
        ("q", 2, 2, 2, 1),
        ("q", 3, 1, 2, 0.5),
        ("q", 4, 0, 2, 0),
        ("z", 1, 0, 0, None),
    ]


def test_numeric_stats_parse_only_plain_decimals(result_of):
    values = [-1, "1", 2.0, "10", "1,200", " 3", "1" * 16, "", True]
    answers = [make_answer("q", value, "number") for value in values]
    answers += [
        make_answer("one", 5, "slider"),
        make_answer("none", "x", "number"),
        make_answer("", 1, "number"),
    ]
    assert (
        result_of(
            reports.numeric_answer_stats,
            """question_id numeric_count other_count min_value max_value mean_value median_value
        stddev_value""",
            survey_submissions=[visit(answers=[*answers, make_answer("q", 7, "text")])],
        )
        == [
            ("none", 0, 1, None, None, None, None, None),
            ("one", 1, 0, 5, 5, 5, 5, None),
            ("q", 4, 5, -1, 10, 3, 1.5, round((70 / 3) ** 0.5, 6)),
        ]
    )


def test_zero_false_and_tab_count_as_answered_but_spaces_as_skipped(result_of):
    answers = [
        make_answer("q", value, remarks=" ")
        for value in (None, "", "  ", [], 0, False, "\t")
    ]
    # Synthetic corruption: a truncated JSON value.
    answers += [make_answer("q", 1) | {"value": "[1"}, make_answer("unknown", "")]
    matrix_answer = matrix(
        make_answer("q", 1, remarks="\n"), make_answer("q", 1, file_name=files(None))
    )
    assert result_of(
        reports.question_skip_rates,
        "source leaves skipped with_remarks with_files skip_rate",
        survey_submissions=[
            visit(answers=[*answers, matrix_answer]),
            visit(None, answers=answers),
        ],
        questions=[{"question_id": "q"}],
    ) == [("survey", 10, 5, 1, 1, 0.5)]


def test_crosstab_uses_last_labelled_choice_outside_matrices(result_of):
    def make_choice(question_id, label, response_type="radio"):
        return make_answer(question_id, 1, response_type, labels=[label])

    forms = [
        [
            make_choice("a", "x"),
            make_choice("B", "no"),
            make_choice("B", "yes"),
            make_choice("B", ""),
        ],
        *[
            [
                make_choice("B", "yes"),
                make_choice("a", "X"),
                make_choice("c", "x", "multiselect"),
            ]
        ]
        * 3,
        [make_choice("B", "yes"), matrix(make_choice("a", "x"))],
    ]
    assert result_of(
        reports.survey_answer_crosstab,
        "question_a question_b label_a label_b submissions share_of_a",
        survey_submissions=[
            visit(None, answers=forms[0]),
            *(visit(answers=form) for form in forms),
        ],
    ) == [("B", "a", "yes", "X", 3, 0.75), ("B", "a", "yes", "x", 1, 0.25)]


def test_evidence_method_is_not_applicable_if_any_status_entry_is_flagged(result_of):
    def make_visit(entity_id, *na_flags, **fields):
        statuses = [{"name": "OB", "not_applicable": flag} for flag in na_flags]
        return visit(
            None, entity_id=entity_id, evidences_status=[*statuses, {}], **fields
        )

    visits = [
        make_visit("a", True, False),
        make_visit("a", True),
        make_visit(None, True),
        make_visit("b", None),
    ]
    assert result_of(
        reports.evidence_method_na_rates,
        "method submissions marked_na entities_marked na_rate",
        observation_submissions=[
            *visits,
            make_visit("c"),
            make_visit("d", True, solution_id=None),
        ],
    ) == [("OB", 4, 3, 1, 0.75)]


def test_completeness_counts_each_listed_question_once(result_of):
    answers = [
        make_answer("a", 0),
        make_answer("a", 1),
        make_answer("b", " "),
        make_answer("unlisted", 1),
    ]
    assert result_of(
        form_completeness,
        "questions answered completeness",
        survey_submissions=[
            visit(answers=[*answers, matrix(qid="m")]),
            visit(answers=[*answers, matrix(make_answer("c", 1), qid="m")]),
            visit(None),
        ],
        solutions=[
            {
                "solution_id": "f",
                "question_sequence_by_ecm": '{"OB":{"S":["a","a","b","c","m","?"]}}',
            }
        ],
        questions=[
            {"question_id": name, "external_id": name} for name in (*"abcm", "unlisted")
        ],
    ) == [(4, 1, 0.25), (4, 3, 0.75)]
