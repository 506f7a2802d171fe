"""Staff survey jobs: the wide respondent-by-choice matrix and its building blocks.

Single-survey queries take the survey with the earliest start date (ties:
least id) unless a survey id is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatekit.operators import survey as S
from estatekit.plans.storage import job_database
from estatekit.sources import sinks
from estatekit.sources.tables import read_table

# Declared types of the stored answer table.
ANSWER_COLUMNS = (("survey_id", "STRING"), ("respondent", "STRING"), ("path", "STRING"), ("parent_choice", "STRING"),
                  ("choice", "STRING"), ("selected", "BOOLEAN"), ("remarks", "STRING"), ("answer", "STRING"))


def _survey(spark, data_dir, survey_id=None):
    return survey_id or S.default_survey_id(read_table(spark, data_dir, "survey"))


def _parsed(spark, data_dir, survey_id=None):
    sid = _survey(spark, data_dir, survey_id)
    return S.responses_for_survey(read_table(spark, data_dir, "survey_responses"), sid)


def survey_exists(spark, data_dir, survey_id=None):
    return S.survey_exists(read_table(spark, data_dir, "survey"), _survey(spark, data_dir, survey_id))


def template_respondent(spark, data_dir):
    return S.template_respondent(read_table(spark, data_dir, "survey_staff"))


def open_answers(spark, data_dir, survey_id=None, path="$.q4"):
    return S.open_answers(_parsed(spark, data_dir, survey_id), path)


def unpivot_choices(spark, data_dir, survey_id=None, path="$.q1"):
    return S.unpivot_choices(_parsed(spark, data_dir, survey_id), path)


def nested_choices(spark, data_dir, survey_id=None):
    return S.unpivot_choices(_parsed(spark, data_dir, survey_id), "$.q3[0].options")


def discover_choices(spark, data_dir, survey_id=None, path="$.q1"):
    return S.discover_choices(unpivot_choices(spark, data_dir, survey_id, path))


def clean_choice_labels(spark, data_dir, survey_id=None, path="$.q1"):
    return S.clean_choice_labels(unpivot_choices(spark, data_dir, survey_id, path))


def merge_remarks(spark, data_dir, survey_id=None, path="$.q1"):
    return S.merge_remarks(unpivot_choices(spark, data_dir, survey_id, path))


def pivot_choices(spark, data_dir, survey_id=None, question=S.DEFAULT_SPEC[0]):
    """The choice block of one question: one row per respondent, one column per choice."""
    long = unpivot_choices(spark, data_dir, survey_id, question.path)
    found = S.discover_choices(long).orderBy("ordinal").select(
        "AvailableChoice", S.choice_column_name(question.name, S.F.col("AvailableChoice")).alias("name")
    ).collect()
    return S.pivot_choices(long, [r["AvailableChoice"] for r in found], [r["name"] for r in found])


def survey_column_names(spark, data_dir, survey_id=None, spec=S.DEFAULT_SPEC):
    return S.survey_column_names(_parsed(spark, data_dir, survey_id), spec)


def survey_matrix(spark: SparkSession, data_dir: str, survey_id: str | None = None,
                  spec=S.DEFAULT_SPEC, template: str | None = None) -> DataFrame:
    """The wide matrix of one survey for ``spec`` (see :func:`estatekit.operators.survey.survey_matrix`)."""
    return S.survey_matrix(read_table(spark, data_dir, "survey_responses"), read_table(spark, data_dir, "survey"),
                           _survey(spark, data_dir, survey_id), spec, template=template)


def malformed_responses(spark, data_dir):
    return S.malformed_responses(read_table(spark, data_dir, "survey_responses"),
                                 read_table(spark, data_dir, "survey"))


def repeat_submissions(spark, data_dir):
    return S.repeat_submissions(read_table(spark, data_dir, "survey_responses"))


def choice_frequencies(spark, data_dir):
    return S.choice_frequencies(read_table(spark, data_dir, "survey_responses"))


def choice_crosstab(spark, data_dir):
    """How the choices of one question go together with those of another, for every survey."""
    return S.choice_crosstab(read_table(spark, data_dir, "survey_responses"))


def survey_answer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored table of everyone's final answers and read it back."""
    db, folder = job_database(spark, data_dir)
    answers = S.survey_answer_table(read_table(spark, data_dir, "survey"), read_table(spark, data_dir, "survey_responses"))
    sinks.replace_table(answers, f"{db}.survey_answers", ANSWER_COLUMNS, f"{folder}/survey_answers")
    return spark.table(f"{db}.survey_answers")


def staff_response_check(spark, data_dir):
    return S.staff_response_check(read_table(spark, data_dir, "survey_staff"),
                                  read_table(spark, data_dir, "survey_responses"))


def survey_response_rate(spark, data_dir):
    return S.response_rate(*[read_table(spark, data_dir, t) for t in ("survey", "survey_staff", "survey_responses")])


# --- the same results as plain SQL, for cross-checking --------------------------

_DEFAULT = "(SELECT id FROM survey ORDER BY start_date, id LIMIT 1)"

_RESPONSES = f"""r AS (
  SELECT id, CASE WHEN json_valid(answer_js) THEN CAST(answer_js AS JSON) END AS j
  FROM survey_responses WHERE upper(survey_id) = upper({_DEFAULT})),
p AS (SELECT id, j, json_extract_string(j, '$.staffNo') AS Respondent FROM r)"""


def _unpivot_sql(path: str) -> str:
    return f"""{_RESPONSES},
a AS (SELECT id, Respondent, json_extract(j, '{path}') AS arr FROM p),
e AS (SELECT id, Respondent, unnest(json_extract(arr, '$[*]')) AS el,
             unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS position
      FROM a WHERE json_type(arr) = 'ARRAY'),
u AS (SELECT id, Respondent, CAST(position AS INTEGER) AS position,
             json_extract_string(el, '$.value') AS AvailableChoice,
             CAST(CAST(json_extract_string(el, '$.selected') AS BOOLEAN) AS INTEGER) AS IsSelected,
             json_extract_string(el, '$.remarks') AS Remarks
      FROM e)"""


SURVEY_EXISTS_SQL = f"""SELECT {_DEFAULT} AS survey_id, count(*) AS matches, count(*) = 1 AS ok
FROM survey WHERE upper(id) = upper({_DEFAULT})"""

TEMPLATE_RESPONDENT_SQL = "SELECT min(staff_no) AS staff_no FROM survey_staff WHERE has_answered HAVING count(*) > 0"

OPEN_ANSWERS_SQL = f"""WITH {_RESPONSES}
SELECT id, Respondent,
       CASE WHEN json_type(j, '$.q4') IN ('OBJECT', 'ARRAY') THEN NULL
            ELSE json_extract_string(j, '$.q4') END AS OpenEndAnswer
FROM p"""

UNPIVOT_CHOICES_SQL = f"WITH {_unpivot_sql('$.q1')}\nSELECT * FROM u"

NESTED_CHOICES_SQL = f"WITH {_unpivot_sql('$.q3[0].options')}\nSELECT * FROM u"

DISCOVER_CHOICES_SQL = f"""WITH {_unpivot_sql('$.q1')},
f AS (SELECT AvailableChoice, min(position) AS first_position FROM u
      WHERE AvailableChoice IS NOT NULL GROUP BY AvailableChoice)
SELECT AvailableChoice, first_position,
       CAST(row_number() OVER (ORDER BY first_position, AvailableChoice) AS INTEGER) AS ordinal
FROM f"""

CLEAN_CHOICE_LABELS_SQL = f"""WITH {_unpivot_sql('$.q1')}
SELECT label, regexp_replace(regexp_replace(label, '[^\\p{{L}}\\p{{N}}]+', '_', 'g'), '^_+|_+$', '', 'g') AS clean_label
FROM (SELECT DISTINCT AvailableChoice AS label FROM u WHERE AvailableChoice IS NOT NULL)"""

MERGE_REMARKS_SQL = f"""WITH {_unpivot_sql('$.q1')}
SELECT Respondent, string_agg(DISTINCT Remarks, ',' ORDER BY Remarks) AS Remarks
FROM u WHERE Remarks IS NOT NULL GROUP BY Respondent"""

MALFORMED_RESPONSES_SQL = """SELECT id, survey_id,
  CASE WHEN NOT json_valid(answer_js) THEN 'invalid_json'
       WHEN json_type(CAST(answer_js AS JSON), '$.staffNo') IS DISTINCT FROM 'VARCHAR' THEN 'no_staff_no'
       ELSE 'unknown_survey' END AS reason
FROM survey_responses
WHERE NOT json_valid(answer_js)
   OR json_type(CASE WHEN json_valid(answer_js) THEN CAST(answer_js AS JSON) END, '$.staffNo') IS DISTINCT FROM 'VARCHAR'
   OR upper(survey_id) NOT IN (SELECT upper(id) FROM survey)"""

_VALID = """v AS (
  SELECT id, survey_id, create_date, CAST(answer_js AS JSON) AS j FROM survey_responses
  WHERE json_valid(answer_js)),
vs AS (SELECT *, json_extract_string(j, '$.staffNo') AS staff_no FROM v
       WHERE json_type(j, '$.staffNo') = 'VARCHAR')"""

REPEAT_SUBMISSIONS_SQL = f"""WITH {_VALID}
SELECT upper(survey_id) AS survey_id, staff_no, count(*) AS submissions,
       min(create_date) AS first_date, max(create_date) AS last_date
FROM vs GROUP BY upper(survey_id), staff_no HAVING count(*) >= 2"""

CHOICE_FREQUENCIES_SQL = f"""WITH {_VALID},
k AS (SELECT id, upper(survey_id) AS survey_id, json_extract_string(j, '$.staffNo') AS staff_no, j,
             unnest(json_keys(j)) AS question FROM v),
q AS (SELECT id, survey_id, staff_no, question, json_extract(j, '$."' || question || '"') AS arr FROM k
      WHERE regexp_full_match(question, 'q[0-9]+')),
e AS (SELECT id, survey_id, staff_no, question, unnest(json_extract(arr, '$[*]')) AS el FROM q
      WHERE json_type(arr) = 'ARRAY'),
c AS (SELECT id, survey_id, staff_no, question, json_extract_string(el, '$.value') AS label,
             CAST(json_extract_string(el, '$.selected') AS BOOLEAN) AS selected FROM e),
per AS (SELECT survey_id, question, label, id, max(staff_no) AS staff_no,
               coalesce(bool_or(selected), false) AS selected
        FROM c GROUP BY survey_id, question, label, id)
SELECT survey_id, question, label, count(*) AS offered, count(*) FILTER (WHERE selected) AS selected,
       count(DISTINCT CASE WHEN selected THEN staff_no END) AS respondents
FROM per GROUP BY survey_id, question, label"""

STAFF_RESPONSE_CHECK_SQL = """WITH counts AS (
  SELECT json_extract_string(CAST(answer_js AS JSON), '$.staffNo') AS staff_no, count(*) AS responses
  FROM survey_responses WHERE json_valid(answer_js) AND json_extract_string(CAST(answer_js AS JSON), '$.staffNo') IS NOT NULL
  GROUP BY 1),
j AS (SELECT s.staff_no, s.has_answered, CAST(coalesce(c.responses, 0) AS BIGINT) AS responses
      FROM survey_staff s LEFT JOIN counts c ON c.staff_no = s.staff_no)
SELECT staff_no, has_answered, responses,
       CASE WHEN has_answered AND responses = 0 THEN 'flagged_without_response'
            ELSE 'response_not_flagged' END AS status
FROM j WHERE (has_answered AND responses = 0) OR (NOT coalesce(has_answered, false) AND responses > 0)"""

SURVEY_RESPONSE_RATE_SQL = """WITH answers AS (
  SELECT upper(survey_id) AS survey_id, json_extract_string(CAST(answer_js AS JSON), '$.staffNo') AS staff_no
  FROM survey_responses
  WHERE json_type(CASE WHEN json_valid(answer_js) THEN CAST(answer_js AS JSON) END, '$.staffNo') = 'VARCHAR')
SELECT s.survey_id, b.branch, count(DISTINCT a.staff_no) AS answered,
       count(DISTINCT CASE WHEN b.has_answered THEN b.staff_no END) AS flagged,
       CAST(count(DISTINCT a.staff_no) AS DOUBLE)
         / nullif(count(DISTINCT CASE WHEN b.has_answered THEN b.staff_no END), 0) AS response_rate
FROM (SELECT DISTINCT upper(id) AS survey_id FROM survey) s CROSS JOIN survey_staff b
LEFT JOIN answers a ON a.survey_id = s.survey_id AND a.staff_no = b.staff_no
GROUP BY s.survey_id, b.branch"""

CHOICE_CROSSTAB_SQL = f"""WITH {_VALID},
k AS (SELECT upper(survey_id) AS survey_id, staff_no, j, unnest(json_keys(j)) AS question FROM vs),
q AS (SELECT survey_id, staff_no, question, json_extract(j, '$."' || question || '"') AS arr FROM k
      WHERE regexp_full_match(question, 'q[0-9]+')),
e AS (SELECT survey_id, staff_no, question, unnest(json_extract(arr, '$[*]')) AS el FROM q WHERE json_type(arr) = 'ARRAY'),
picks AS (SELECT DISTINCT survey_id, staff_no, question, json_extract_string(el, '$.value') AS label FROM e
          WHERE json_extract_string(el, '$.selected') = 'true' AND json_extract_string(el, '$.value') IS NOT NULL),
alone AS (SELECT survey_id, question, label, count(*) AS picked FROM picks GROUP BY ALL),
both_ AS (SELECT a.survey_id, a.question AS question_a, a.label AS label_a, b.question AS question_b,
                 b.label AS label_b, count(*) AS picked_both
          FROM picks a JOIN picks b ON b.survey_id = a.survey_id AND b.staff_no = a.staff_no AND b.question > a.question
          GROUP BY ALL)
SELECT p.survey_id, question_a, label_a, question_b, label_b, picked_both, a.picked AS picked_a, b.picked AS picked_b,
       picked_both / a.picked AS share_of_a
FROM both_ p
JOIN alone a ON a.survey_id = p.survey_id AND a.question = question_a AND a.label = label_a
JOIN alone b ON b.survey_id = p.survey_id AND b.question = question_b AND b.label = label_b"""
