"""Survey matrix on a hand-worked sample, label cleaning and response checks."""

from __future__ import annotations

import pytest

from estatekit.operators import survey as S

SURVEY_ID = "7D0C52E4-91AF-4C36-8E1B-5A2F6B90D3C7"

# Made-up questionnaire answers for the test.
DOCS = [
    (1, SURVEY_ID.lower(), '{"staffNo":"001","q1":[{"value":"A","selected":true,"remarks":"y"},'
                           '{"value":"B (other)","selected":false,"remarks":"x"}],"q2":"nil"}'),
    (2, SURVEY_ID, '{"staffNo":"002","q1":[{"value":"A","selected":false}]}'),
    (3, SURVEY_ID, '{"staffNo":"003","q2":"absent from the first block"}'),
    (4, SURVEY_ID, '{"staffNo":"004","q1":[{"value":"A","selected":true}'),
    (5, "other", '{"staffNo":"005","q1":[{"value":"Z","selected":true}]}'),
]


@pytest.fixture()
def responses(spark):
    import datetime as dt

    return spark.createDataFrame([(i, s, dt.date(2024, 1, i), d) for i, s, d in DOCS],
                                 "id bigint, survey_id string, create_date date, answer_js string")


@pytest.fixture()
def surveys(spark):
    import datetime as dt

    return spark.createDataFrame([(SURVEY_ID, "t", dt.date(2024, 1, 1)), ("DUP", "t", dt.date(2024, 1, 2)),
                                  ("dup", "t", dt.date(2024, 1, 2))], "id string, title string, start_date date")


SPEC = [S.Question("$.q1", "q1", with_remarks=True), S.Question("$.q2", "q2", with_remarks=True, is_open=True)]


def test_matrix_matches_hand_worked_case(spark, responses, surveys):
    m = S.survey_matrix(responses, surveys, SURVEY_ID, SPEC)
    assert m.columns == ["Respondent", "q1_A", "q1_B_other", "q1_Remarks", "q2_Answer"]
    assert sorted(tuple(r) for r in m.collect()) == [("001", 1, 0, "x,y", "nil"), ("002", 0, None, None, None)]
    names = [r["column_name"] for r in S.survey_column_names(
        S.responses_for_survey(responses, SURVEY_ID), SPEC).orderBy("column_order").collect()]
    assert names == m.columns


def test_matrix_rejects_bad_input(spark, responses, surveys):
    with pytest.raises(ValueError):
        S.survey_matrix(responses, surveys, "missing", SPEC)
    with pytest.raises(ValueError):
        S.survey_matrix(responses, surveys, "dup", SPEC)
    with pytest.raises(ValueError):
        S.survey_matrix(responses, surveys, SURVEY_ID, [])


def test_question_without_choices_adds_no_columns(spark, responses, surveys):
    spec = [*SPEC, S.Question("$.q9", "q9", with_remarks=True)]
    names = S.survey_column_names(S.responses_for_survey(responses, SURVEY_ID), spec).orderBy("column_order")
    assert [r["column_name"] for r in names.collect()] == S.survey_matrix(responses, surveys, SURVEY_ID, spec).columns
    assert S.survey_matrix(responses, surveys, SURVEY_ID, spec).columns[-1] == "q2_Answer"


def test_repeat_submission_gives_one_row_of_flags(spark, surveys):
    # Made-up answers: the same person submits twice.
    docs = ['{"staffNo":"1","q1":[{"value":"A","selected":true},{"value":"B","selected":false}],"q2":"b"}',
            '{"staffNo":"1","q1":[{"value":"A","selected":true},{"value":"B","selected":true}],"q2":"a"}']
    rows = spark.createDataFrame([(i, SURVEY_ID, d) for i, d in enumerate(docs)],
                                 "id bigint, survey_id string, answer_js string")
    assert [tuple(r) for r in S.survey_matrix(rows, surveys, SURVEY_ID, SPEC).collect()] == [("1", 1, 1, None, "a,b")]


def test_only_single_valid_documents_are_read(spark):
    # Made-up documents, some deliberately damaged.
    texts = ['{"staffNo":"1"}', '{"staffNo":"1"} junk', '{"staffNo":"1"}{"staffNo":"2"}', '', '{"a":1,"a":2,"staffNo":"3"}',
             '{"staffNo":"1"}] junk', '{"staffNo":"1"}} junk', '{"staffNo":"1"}, {"staffNo":"2"}']
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, answer_js string")
    got = {r["id"]: r["Respondent"] for r in S.parse_responses(rows).collect()}
    assert got == {0: "1", 1: None, 2: None, 3: None, 4: "3", 5: None, 6: None, 7: None}


def test_template_restricts_choices(spark, responses, surveys):
    m = S.survey_matrix(responses, surveys, SURVEY_ID, SPEC, template="002")
    assert m.columns == ["Respondent", "q1_A", "q1_Remarks", "q2_Answer"]


def test_unpivot_and_invalid_documents(spark, responses):
    parsed = S.responses_for_survey(responses, SURVEY_ID)
    rows = sorted(tuple(r) for r in S.unpivot_choices(parsed, "$.q1").collect())
    assert rows == [(1, "001", 0, "A", 1, "y"), (1, "001", 1, "B (other)", 0, "x"), (2, "002", 0, "A", 0, None)]
    answers = {r["id"]: r["OpenEndAnswer"] for r in S.open_answers(parsed, "$.q2").collect()}
    assert answers == {1: "nil", 2: None, 3: "absent from the first block", 4: None}
    merged = {r["Respondent"]: r["Remarks"] for r in S.merge_remarks(S.unpivot_choices(parsed, "$.q1")).collect()}
    assert merged == {"001": "x,y"}


def test_clean_labels(spark):
    df = spark.createDataFrame([("B (other)",), ("非常有幫助",), ("__x__y__",), ("（全形）括號",), ("!!!",), ("Ab9",)],
                               "AvailableChoice string")
    got = {r["label"]: r["clean_label"] for r in S.clean_choice_labels(df).collect()}
    assert got == {"B (other)": "B_other", "非常有幫助": "非常有幫助", "__x__y__": "x_y", "（全形）括號": "全形_括號",
                   "!!!": "", "Ab9": "Ab9"}


def test_malformed_and_exists(spark, responses, surveys):
    bad = {r["id"]: r["reason"] for r in S.malformed_responses(responses, surveys).collect()}
    assert bad == {4: "invalid_json", 5: "unknown_survey"}
    assert S.survey_exists(surveys, SURVEY_ID.lower()).first()["ok"]
    row = S.survey_exists(surveys, "dup").first()
    assert (row["matches"], row["ok"]) == (2, False)


def test_response_rate_needs_a_text_staff_number(spark):
    # Made-up staff and answers; the second answer's number is not a text.
    import datetime as dt

    surveys = spark.createDataFrame([("s", "t", dt.date(2024, 1, 1))], "id string, title string, start_date date")
    staff = spark.createDataFrame([("12", "b", True), ("13", "b", True)], "staff_no string, branch string, has_answered boolean")
    rows = spark.createDataFrame([(1, "S", '{"staffNo":"13"}'), (2, "S", '{"staffNo":12}')],
                                 "id bigint, survey_id string, answer_js string")
    assert [tuple(r) for r in S.response_rate(surveys, staff, rows).collect()] == [("S", "b", 1, 2, 0.5)]


def test_crosstab_pools_repeat_submissions(spark):
    # Made-up answers: person 1 submits twice, person 2 holds an element that is no choice.
    docs = ['{"staffNo":"1","q1":[{"value":"A","selected":true},{"value":"B","selected":false}],"q2":[{"value":"X","selected":false}]}',
            '{"staffNo":"1","q1":[{"value":"A","selected":true}],"q2":[{"value":"X","selected":true}]}',
            '{"staffNo":"2","q1":[7,{"value":"A","selected":true},{"selected":true}],"q2":"text","q10":[{"value":"A","selected":true}]}',
            '{"staffNo":3,"q1":[{"value":"A","selected":true}],"q2":[{"value":"X","selected":true}]}']
    rows = spark.createDataFrame([(i, "s", d) for i, d in enumerate(docs)], "id bigint, survey_id string, answer_js string")
    expected = [("S", "q1", "A", "q10", "A", 1, 2, 1, 0.5), ("S", "q1", "A", "q2", "X", 1, 2, 1, 0.5)]
    assert sorted(tuple(r) for r in S.choice_crosstab(rows).collect()) == expected
    assert sorted(tuple(r) for r in S.choice_crosstab(rows.union(rows)).collect()) == expected


def test_answer_table_holds_final_answers_at_any_depth(spark, surveys):
    # Made-up answers; the respondent's second response of the same day replaces the first entirely.
    import datetime as dt

    day = dt.date(2024, 1, 1)
    docs = [(1, "dup", day, '{"staffNo":"1","q1":"replaced","q2":"gone"}'),
            (2, "DUP", day, '{"staffNo":"1","q1":"","q3":[5,{"value":"A","selected":"yes","options":[{"value":"B","selected":true,'
                            '"options":[{"value":7,"remarks":"r"}]}]}],"q4":6,"other":"x"}'),
            (3, "missing", day, '{"staffNo":"1","q1":"no such survey"}'), (4, "dup", day, '{"staffNo":1,"q1":"no text"}')]
    rows = spark.createDataFrame(docs, "id bigint, survey_id string, create_date date, answer_js string")
    got = sorted(tuple(r)[2:] for r in S.survey_answer_table(surveys, rows).collect())
    assert got == [("q1", None, None, None, None, ""), ("q3[1]", None, "A", None, None, None),
                   ("q3[1].options[0]", "A", "B", True, None, None),
                   ("q3[1].options[0].options[0]", "B", None, None, "r", None)]
    assert S.survey_answer_table(surveys, rows.limit(0)).count() == 0


def test_answer_table_matches_parsed_json(spark, sf_dir):
    import json

    from estatekit.plans import survey_matrix as P
    from estatekit.sources.tables import read_table

    known = {r["id"].upper() for r in read_table(spark, sf_dir, "survey").collect()}
    last = {}
    for r in sorted(read_table(spark, sf_dir, "survey_responses").collect(), key=lambda r: (r["create_date"], r["id"])):
        try:
            doc = json.loads(r["answer_js"])
        except ValueError:
            continue
        if isinstance(doc.get("staffNo"), str) and r["survey_id"].upper() in known:
            last[r["survey_id"].upper(), doc["staffNo"]] = doc

    def choices(items, path, parent):
        for i, c in enumerate(items):
            yield f"{path}[{i}]", parent, c.get("value"), c.get("selected"), c.get("remarks"), None
            yield from choices(c.get("options", []), f"{path}[{i}].options", c.get("value"))

    expected = []
    for key, doc in last.items():
        for q, value in doc.items():
            if q[0] == "q" and q[1:].isdigit():
                found = [(q, None, None, None, None, value)] if isinstance(value, str) else choices(value, q, None)
                expected += [(*key, *row) for row in found]
    for _ in range(2):  # a rerun replaces the table
        got = [tuple(r) for r in P.survey_answer_table(spark, sf_dir).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_choices_with_equal_names_keep_their_own_columns(spark):
    long = spark.createDataFrame([("001", "A (b)", 1), ("001", "a b", 0), ("002", "A-b", 1)],
                                 "Respondent string, AvailableChoice string, IsSelected int")
    wide = S.pivot_choices(long, ["A (b)", "a b", "A-b", "c"], ["q1_A_b", "q1_a_b", "q1_A_b", "q1_A_b_2"])
    assert wide.columns == ["Respondent", "q1_A_b", "q1_a_b_2_", "q1_A_b_3", "q1_A_b_2"]
    assert sorted(map(tuple, wide.collect())) == [("001", 1, 0, None, None), ("002", None, None, 1, None)]
