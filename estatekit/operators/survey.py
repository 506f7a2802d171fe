"""Staff surveys: JSON questionnaire responses to a respondent-by-choice matrix.

Each response is one JSON document (``answer_js``) holding ``staffNo`` and
questions ``q1``, ``q2``, ...: a multiple-choice question is an array of
``{value, selected, remarks?}`` (a nested list sits in ``options`` of a
choice), an open question is a string. Documents are parsed once into
Spark's VARIANT type; every question is then read by path from the parsed
value, and documents that are not valid JSON yield nothing at any path.

The wide matrix needs its column list before the plan is built, so choices
are discovered with one small aggregate and collected; everything else is one
lazy plan with a single grouped aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatekit.functions.text import clean_label

CHOICE_TYPE = "array<struct<value:string,selected:boolean,remarks:string>>"


@dataclass(frozen=True)
class Question:
    """One question of the spec: JSON path, output prefix and flags."""

    path: str
    name: str
    with_remarks: bool = False
    is_open: bool = False


# The spec the agency's staff survey uses: three choice lists (one nested
# under the first choice of q3) and one open question.
DEFAULT_SPEC = (
    Question("$.q1", "q1", with_remarks=True),
    Question("$.q2", "q2"),
    Question("$.q3[0].options", "q3o", with_remarks=True),
    Question("$.q4", "q4", is_open=True),
)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _variant_get(doc: str, path: str, type_name: str) -> Column:
    return F.expr(f"try_variant_get({doc}, {_sql_text(path)}, '{type_name}')")


def _variant_type(doc: str, path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get({doc}, {_sql_text(path)}))")


def parsed_document(responses: DataFrame) -> Column:
    """``answer_js`` as a variant, or NULL if it isn't exactly one valid JSON document.

    The parser ignores what follows the first document. Inside brackets such a rest
    makes the whole invalid, unless it closes the bracket itself; inside braces it
    would have to start with a brace instead. A text that passes both ways, as the only
    element, is one document. A repeated key is valid JSON; its last value counts.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    documents = "try_variant_get(try_parse_json(concat('[', answer_js, '\\n]')), '$', 'array<variant>')"
    alone = "try_parse_json(concat('{\"doc\": ', answer_js, '\\n}')) IS NOT NULL"
    return F.expr(f"CASE WHEN size({documents}) = 1 AND {alone} THEN {documents}[0] END")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed document, NULL if invalid) and ``Respondent``.

    ``Respondent`` is the document's ``staffNo`` as text; leading zeros stay.
    """
    return (responses.withColumn("doc", parsed_document(responses))
            .withColumn("Respondent", _variant_get("doc", "$.staffNo", "string")))


def same_survey(column: str, survey_id: str) -> Column:
    """Survey ids are GUIDs compared ignoring case."""
    return F.upper(F.col(column)) == F.lit(survey_id.upper())


def responses_for_survey(responses: DataFrame, survey_id: str) -> DataFrame:
    """Parsed responses of one survey (filtered before parsing)."""
    return parse_responses(responses.where(same_survey("survey_id", survey_id)))


def default_survey_id(surveys: DataFrame) -> str:
    """The survey with the earliest start date (ties: least id)."""
    row = surveys.select("id", "start_date").orderBy("start_date", "id").first()
    if row is None:
        raise ValueError("there is no survey")
    return row["id"]


def survey_exists(surveys: DataFrame, survey_id: str) -> DataFrame:
    """One row: the id, how many survey rows carry it, and whether that is exactly one."""
    return (surveys.where(same_survey("id", survey_id))
            .agg(F.count(F.lit(1)).alias("matches"))
            .select(F.lit(survey_id).alias("survey_id"), "matches",
                    (F.col("matches") == 1).alias("ok")))


def check_survey(surveys: DataFrame, survey_id: str) -> None:
    """Raise ``ValueError`` unless exactly one survey row has the id."""
    matches = survey_exists(surveys, survey_id).first()["matches"]
    if matches != 1:
        raise ValueError(f"survey {survey_id!r} matches {matches} survey rows, expected exactly one")


def template_respondent(staff: DataFrame) -> DataFrame:
    """Any one staff member who has answered (the least staff number, for repeatability)."""
    return (staff.where(F.col("has_answered")).select("staff_no")
            .orderBy("staff_no").limit(1))


def open_answers(parsed: DataFrame, path: str) -> DataFrame:
    """One row per response: the scalar at ``path`` as text, NULL if absent or not a scalar."""
    return parsed.select("id", "Respondent", _open_answer(path).alias("OpenEndAnswer"))


def _open_answer(path: str) -> Column:
    kind = _variant_type("doc", path)
    scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    return F.when(scalar, _variant_get("doc", path, "string"))


def unpivot_choices(parsed: DataFrame, path: str) -> DataFrame:
    """One row per response and offered choice of the list at ``path``.

    ``IsSelected`` is 1, 0 or NULL when ``selected`` is missing; ``Remarks`` is
    NULL when absent. A missing path or a non-list gives no rows.
    """
    items = _variant_get("doc", path, CHOICE_TYPE)
    return (parsed.select("id", "Respondent", F.posexplode(items).alias("position", "c"))
            .select("id", "Respondent", F.col("position").cast("int").alias("position"),
                    F.col("c.value").alias("AvailableChoice"),
                    F.col("c.selected").cast("int").alias("IsSelected"),
                    F.col("c.remarks").alias("Remarks")))


def discover_choices(unpivoted: DataFrame) -> DataFrame:
    """Distinct choices with the least position seen and a 1-based ordinal.

    The ordinal orders by first position, then label (binary). The result
    has one row per choice of one question, so the global ordering is small.
    """
    firsts = (unpivoted.where(F.col("AvailableChoice").isNotNull())
              .groupBy("AvailableChoice").agg(F.min("position").alias("first_position")))
    w = Window.orderBy("first_position", "AvailableChoice")
    return firsts.withColumn("ordinal", F.row_number().over(w).cast("int"))


def clean_choice_labels(unpivoted: DataFrame) -> DataFrame:
    """Distinct labels with their cleaned identifier form ('' when nothing is left)."""
    return (unpivoted.select(F.col("AvailableChoice").alias("label"))
            .where(F.col("label").isNotNull()).distinct()
            .withColumn("clean_label", clean_label("label")))


def merge_remarks(unpivoted: DataFrame) -> DataFrame:
    """Each respondent's distinct non-NULL remarks, sorted and joined with ','.

    Pairs are de-duplicated before grouping, so a respondent's group only ever
    holds distinct remarks; repeat submissions pool their remarks.
    """
    pairs = unpivoted.select("Respondent", "Remarks").where(F.col("Remarks").isNotNull()).distinct()
    return (pairs.groupBy("Respondent")
            .agg(F.array_join(F.array_sort(F.collect_list("Remarks")), ",").alias("Remarks")))


def choice_column_name(question: str, label: Column) -> Column:
    """``<question>_<clean label>`` with one pass turning '__' into '_'."""
    return F.replace(F.concat(F.lit(question + "_"), clean_label(label)), F.lit("__"), F.lit("_"))


def choice_column_name_text(question: str, cleaned: str) -> str:
    return f"{question}_{cleaned}".replace("__", "_")


def pivot_choices(unpivoted: DataFrame, labels: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per respondent, one column per listed choice: the sum of its flags.

    A choice the respondent was not offered is NULL, not 0; unlisted choices
    are ignored. A name that an earlier choice has, in any case, gets the choice's
    number. Written as conditional sums so the whole pivot is one hash aggregation
    that combines map-side.
    """
    taken, unique = {"respondent", *(n.lower() for n in names)}, []
    for i, name in enumerate(names, 1):
        if name.lower() in [n.lower() for n in unique]:
            name = f"{name}_{i}"
            while name.lower() in taken:
                name += "_"
            taken.add(name.lower())
        unique.append(name)
    aggs = [F.sum(F.when(F.col("AvailableChoice") == F.lit(label), F.col("IsSelected")))
            .cast("int").alias(name) for label, name in zip(labels, unique)]
    return unpivoted.groupBy("Respondent").agg(*aggs)


def _remarks_agg(cond: Column) -> Column:
    merged = F.array_sort(F.collect_set(F.when(cond, F.col("Remarks"))))
    return F.when(F.size(merged) > 0, F.array_join(merged, ","))


def survey_column_names(parsed: DataFrame, spec: Sequence[Question]) -> DataFrame:
    """The ordered output columns of the wide matrix for ``spec``, as ``column_order, column_name``."""
    _, found = _choice_plan(parsed, spec, None)
    names = _matrix_columns(spec, found)
    return parsed.sparkSession.createDataFrame(
        [(i, name) for i, (name, *_) in enumerate(names, 1)], "column_order int, column_name string")


def _choice_plan(parsed: DataFrame, spec: Sequence[Question], template: str | None):
    """Long frame of all choice questions, and the discovered (question, label, clean label) list.

    The list becomes column names, so it comes to Spark's driver.
    """
    choice_idx = [i for i, q in enumerate(spec) if not q.is_open]
    if not choice_idx:
        return None, []
    # One projection reads every choice list from the parsed document, so each
    # response is parsed once however many questions the spec has.
    lists = F.array(*[F.struct(F.lit(i).alias("q"), _variant_get("doc", spec[i].path, CHOICE_TYPE).alias("items"))
                      for i in choice_idx])
    long = (parsed.select("id", "Respondent", F.explode(lists).alias("block"))
            .select("id", "Respondent", F.col("block.q").alias("q"),
                    F.posexplode("block.items").alias("position", "c"))
            .select("id", "Respondent", F.col("position").cast("int").alias("position"),
                    F.col("c.value").alias("AvailableChoice"),
                    F.col("c.selected").cast("int").alias("IsSelected"),
                    F.col("c.remarks").alias("Remarks"), "q"))
    source = long if template is None else long.where(F.col("Respondent") == F.lit(template))
    found = (source.where(F.col("AvailableChoice").isNotNull())
             .groupBy("q", "AvailableChoice").agg(F.min("position").alias("p"))
             .withColumn("cleaned", clean_label("AvailableChoice"))
             .orderBy("q", "p", "AvailableChoice").collect())
    return long, [(r["q"], r["AvailableChoice"], r["cleaned"]) for r in found]


def _matrix_columns(spec: Sequence[Question], found: Sequence[tuple[int, str, str]]) -> list[tuple]:
    """(name, question number, kind, label) of each matrix column; a question without choices has none."""
    columns = [("Respondent", -1, "key", None)]
    for i, q in enumerate(spec):
        labels = [(label, cleaned) for number, label, cleaned in found if number == i]
        columns += [(choice_column_name_text(q.name, cleaned), i, "choice", label) for label, cleaned in labels]
        if q.is_open:
            columns.append((f"{q.name}_Answer", i, "answer", None))
        elif labels and q.with_remarks:
            columns.append((f"{q.name}_Remarks", i, "remarks", None))
    return columns


def _joined(values: Column) -> Column:
    """Distinct non-NULL values in order, comma-joined; NULL if there are none."""
    merged = F.array_sort(F.collect_set(values))
    return F.when(F.size(merged) > 0, F.array_join(merged, ","))


def survey_matrix(responses: DataFrame, surveys: DataFrame, survey_id: str,
                  spec: Sequence[Question], template: str | None = None) -> DataFrame:
    """The wide respondent-by-choice matrix of one survey, one row for each respondent.

    Columns: ``Respondent``; then per spec entry in order: one int column per
    discovered choice (``<Q>_<label>``: 1 if any of the respondent's submissions
    selected it, 0 if not, NULL if it was never offered), ``<Q>_Remarks`` when
    flagged, or ``<Q>_Answer`` for an open question (remark flags are ignored
    there). Remarks and open answers of repeat submissions are pooled. Choices are
    discovered over all respondents of the survey, or only from ``template``'s
    responses when given. A question without choices adds no columns.

    Rows: the respondents of the first spec entry. Responses without a staff
    number share the row of a NULL respondent.

    Raises ``ValueError`` when the survey id does not match exactly one survey,
    when the spec is empty, or when two labels clean to the same (or an empty)
    column name.
    """
    if not spec:
        raise ValueError("the question spec is empty")
    check_survey(surveys, survey_id)
    parsed = responses_for_survey(responses, survey_id).where(F.col("doc").isNotNull())
    _, found = _choice_plan(parsed, spec, template)
    columns = _matrix_columns(spec, found)
    seen: set[str] = set()
    for name, i, _, label in columns:
        if name.lower() in seen or name == f"{spec[i].name}_" and label is not None:
            raise ValueError(f"choice {label!r} gives an empty or repeated column name {name!r}")
        seen.add(name.lower())

    # One row per response and question with its open answers, then one per offered choice.
    lists = [F.struct(F.lit(i).alias("q"), _variant_get("doc", q.path, CHOICE_TYPE).alias("items"))
             for i, q in enumerate(spec) if not q.is_open]
    nothing = F.struct(F.lit(-1).alias("q"), F.array().cast(CHOICE_TYPE).alias("items"))
    answers = {f"_a{i}": _open_answer(q.path) for i, q in enumerate(spec) if q.is_open}
    rows = (parsed.select("Respondent", *[a.alias(name) for name, a in answers.items()],
                          F.explode(F.array(*lists or [nothing])).alias("block"))
            .select("Respondent", *answers, F.col("block.q").alias("q"), F.explode_outer("block.items").alias("c")))
    aggregates = {
        "choice": lambda i, label: F.max(F.when((F.col("q") == i) & (F.col("c.value") == F.lit(label)),
                                                F.col("c.selected").cast("int"))),
        "remarks": lambda i, _: _joined(F.when(F.col("q") == i, F.col("c.remarks"))),
        "answer": lambda i, _: _joined(F.col(f"_a{i}")),
    }
    # A first question with choices decides who has a row.
    in_matrix = F.max((F.col("q") == 0) & F.col("c").isNotNull()) if any(i == 0 for i, *_ in found) else F.lit(True)
    return (rows.groupBy("Respondent").agg(in_matrix.alias("_in_matrix"), *[
        aggregates[kind](i, label).alias(name) for name, i, kind, label in columns[1:]])
            .where("_in_matrix").drop("_in_matrix"))


def malformed_responses(responses: DataFrame, surveys: DataFrame) -> DataFrame:
    """Responses that cannot be used, with the first reason.

    ``invalid_json``; ``no_staff_no`` (no string ``staffNo`` at top level);
    ``unknown_survey`` (no survey id matches, ignoring case).
    """
    known = surveys.select(F.upper("id").alias("_sid")).distinct().withColumn("_known", F.lit(True))
    parsed = (responses.select("id", "survey_id", "answer_js")
              .withColumn("doc", parsed_document(responses))
              .withColumn("_sid", F.upper("survey_id")))
    reason = (F.when(F.col("doc").isNull(), "invalid_json")
              .when(F.coalesce(_variant_type("doc", "$.staffNo") != F.lit("STRING"), F.lit(True)),
                    "no_staff_no")
              .when(F.col("_known").isNull(), "unknown_survey"))
    return (parsed.join(known, "_sid", "left")
            .select("id", "survey_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def valid_responses(responses: DataFrame) -> DataFrame:
    """Parsed responses whose document is valid JSON with a string ``staffNo``."""
    parsed = parse_responses(responses)
    return parsed.where(F.col("doc").isNotNull()
                        & (_variant_type("doc", "$.staffNo") == F.lit("STRING")))


def repeat_submissions(responses: DataFrame) -> DataFrame:
    """Staff who answered the same survey more than once."""
    return (valid_responses(responses.select("id", "survey_id", "create_date", "answer_js"))
            .groupBy(F.upper("survey_id").alias("survey_id"), F.col("Respondent").alias("staff_no"))
            .agg(F.count(F.lit(1)).alias("submissions"),
                 F.min("create_date").alias("first_date"),
                 F.max("create_date").alias("last_date"))
            .where(F.col("submissions") >= 2))


def choice_frequencies(responses: DataFrame) -> DataFrame:
    """Per survey, question and label: responses offering it, selecting it, and distinct selecting staff.

    Every top-level key ``q<digits>`` holding a list is a question; nested
    options are not counted. A label listed twice in one response counts once.
    """
    parsed = parse_responses(responses.select("id", "survey_id", "answer_js"))
    entries = parsed.select(
        "id", F.upper("survey_id").alias("survey_id"), "Respondent",
        F.explode(F.expr("try_variant_get(doc, '$', 'map<string,variant>')")).alias("question", "value"))
    lists = entries.where(F.col("question").rlike("^q[0-9]+$")
                          & F.expr("schema_of_variant(value)").startswith("ARRAY"))
    choices = (lists.select("id", "survey_id", "Respondent", "question",
                            F.explode(F.expr(f"try_variant_get(value, '$', '{CHOICE_TYPE}')")).alias("c"))
               .select("id", "survey_id", "Respondent", "question",
                       F.col("c.value").alias("label"), F.col("c.selected").alias("selected")))
    per_response = (choices.groupBy("survey_id", "question", "label", "id")
                    .agg(F.max("Respondent").alias("Respondent"),
                         F.coalesce(F.bool_or("selected"), F.lit(False)).alias("selected")))
    return (per_response.groupBy("survey_id", "question", "label")
            .agg(F.count(F.lit(1)).alias("offered"),
                 F.count(F.when(F.col("selected"), True)).alias("selected"),
                 F.count_distinct(F.when(F.col("selected"), F.col("Respondent"))).alias("respondents")))


def picked_choices(responses: DataFrame) -> DataFrame:
    """Distinct ``survey_id, Respondent, question, label`` of the choices that respondents selected.

    Questions are the top-level keys ``q<digits>`` that hold a list. Each element is
    read on its own, so one that is not a choice does not hide the others. Choices
    without a label and nested options are left out.
    """
    entries = (valid_responses(responses.select("survey_id", "answer_js"))
               .select(F.upper("survey_id").alias("survey_id"), "Respondent",
                       F.explode(F.expr("try_variant_get(doc, '$', 'map<string,variant>')")).alias("question", "value"))
               .where(F.col("question").rlike("^q[0-9]+$")))
    return (entries.select("survey_id", "Respondent", "question",
                           F.explode(F.expr("try_variant_get(value, '$', 'array<variant>')")).alias("c"))
            .where((_variant_type("c", "$.selected") == "BOOLEAN") & _variant_get("c", "$.selected", "boolean"))
            .select("survey_id", "Respondent", "question", _variant_get("c", "$.value", "string").alias("label"))
            .where(F.col("label").isNotNull()).distinct())


def choice_crosstab(responses: DataFrame) -> DataFrame:
    """How many respondents picked a choice of one question together with a choice of another.

    All of a respondent's submissions to a survey count as one set of picks, and
    pairs are formed within that set, so no join of picks with picks is needed.
    ``share_of_a`` is the part of those who picked the first choice.
    """
    picks = picked_choices(responses)
    sets = picks.groupBy("survey_id", "Respondent").agg(F.collect_list(F.struct("question", "label")).alias("picks"))
    pairs = (sets.select("survey_id", "picks", F.explode("picks").alias("a"))
             .select("survey_id", "a", F.explode(F.filter("picks", lambda b: b["question"] > F.col("a.question"))).alias("b"))
             .groupBy("survey_id", F.col("a.question").alias("question_a"), F.col("a.label").alias("label_a"),
                      F.col("b.question").alias("question_b"), F.col("b.label").alias("label_b"))
             .agg(F.count(F.lit(1)).alias("picked_both")))
    alone = picks.groupBy("survey_id", "question", "label").agg(F.count(F.lit(1)).alias("picked"))
    for side in "ab":
        pairs = pairs.join(alone.toDF("survey_id", f"question_{side}", f"label_{side}", f"picked_{side}"),
                           ["survey_id", f"question_{side}", f"label_{side}"])
    return pairs.select("survey_id", "question_a", "label_a", "question_b", "label_b", "picked_both", "picked_a",
                        "picked_b", (F.col("picked_both") / F.col("picked_a")).alias("share_of_a"))


def staff_response_check(staff: DataFrame, responses: DataFrame) -> DataFrame:
    """Staff whose answered flag disagrees with the responses stored for them."""
    parsed = parse_responses(responses.select("id", "answer_js"))
    counts = (parsed.where(F.col("doc").isNotNull() & F.col("Respondent").isNotNull())
              .groupBy(F.col("Respondent").alias("staff_no")).agg(F.count(F.lit(1)).alias("responses")))
    joined = (staff.select("staff_no", "has_answered").join(counts, "staff_no", "left")
              .withColumn("responses", F.coalesce("responses", F.lit(0)).cast("bigint")))
    status = (F.when(F.col("has_answered") & (F.col("responses") == 0), "flagged_without_response")
              .when(~F.coalesce(F.col("has_answered"), F.lit(False)) & (F.col("responses") > 0),
                    "response_not_flagged"))
    return (joined.select("staff_no", "has_answered", "responses", status.alias("status"))
            .where(F.col("status").isNotNull()))


def response_rate(surveys: DataFrame, staff: DataFrame, responses: DataFrame) -> DataFrame:
    """Per survey and branch, the staff who answered against the staff flagged as answered.

    Every survey meets every branch, so branches without answers are listed too.
    Repeat submissions and responses of unknown surveys or staff count nothing.
    """
    staff_no = F.when(F.col("has_answered"), F.col("staff_no"))
    branches = staff.groupBy("branch").agg(F.count_distinct(staff_no).alias("flagged"))
    answered = (valid_responses(responses.select("survey_id", "answer_js"))
                .select(F.upper("survey_id").alias("survey_id"), F.col("Respondent").alias("staff_no")).distinct()
                .join(staff.select("staff_no", "branch").distinct(), "staff_no")
                .groupBy("survey_id", "branch").agg(F.count(F.lit(1)).alias("answered")))
    return (surveys.select(F.upper("id").alias("survey_id")).distinct().crossJoin(branches)
            .join(answered, ["survey_id", "branch"], "left")
            .select("survey_id", "branch", F.coalesce("answered", F.lit(0)).cast("bigint").alias("answered"), "flagged",
                    F.try_divide(F.coalesce("answered", F.lit(0)), "flagged").cast("double").alias("response_rate")))


def final_responses(surveys: DataFrame, responses: DataFrame) -> DataFrame:
    """``survey_id, Respondent, doc`` of each respondent's last valid response to each known survey."""
    known = surveys.select(F.upper("id").alias("survey_id")).distinct()
    latest = F.max_by("doc", F.struct("create_date", "id"))
    return (valid_responses(responses.select("id", F.upper("survey_id").alias("survey_id"), "create_date", "answer_js"))
            .join(known, "survey_id", "left_semi").groupBy("survey_id", "Respondent").agg(latest.alias("doc")))


def survey_answer_table(surveys: DataFrame, responses: DataFrame) -> DataFrame:
    """Everyone's final answers to all surveys, one row per answer or offered choice.

    ``path`` names the place in the response, such as ``q4``, ``q3[0]`` or ``q3[0].options[2]``.
    Open answers fill ``answer``; choices fill ``choice``, ``selected`` and ``remarks``, and
    nested ones ``parent_choice``. Fields that are missing or of another type are NULL.
    Options are followed to whatever depth the responses have.
    """
    def field(name: str, kind: str, of: str = "c") -> Column:
        return F.when(_variant_type(of, f"$.{name}") == kind.upper(), _variant_get(of, f"$.{name}", kind))

    def choices(rows: DataFrame, items: str, prefix: Column, parent: Column) -> DataFrame:
        """One row for each object in the list ``items``."""
        return (rows.select("survey_id", "respondent", prefix.alias("prefix"), parent.alias("parent_choice"),
                            F.posexplode(F.expr(items)).alias("i", "c"))
                .where(F.expr("schema_of_variant(c)").startswith("OBJECT"))
                .select("survey_id", "respondent", F.concat("prefix", F.lit("["), "i", F.lit("]")).alias("path"),
                        "parent_choice", "c"))

    entries = (final_responses(surveys, responses)
               .select("survey_id", F.col("Respondent").alias("respondent"),
                       F.explode(F.expr("try_variant_get(doc, '$', 'map<string,variant>')")).alias("path", "value"))
               .where(F.col("path").rlike("^q[0-9]+$")))
    nothing = F.lit(None).cast("string")
    table = (entries.where("schema_of_variant(value) = 'STRING'")
             .select("survey_id", "respondent", "path", nothing.alias("parent_choice"), nothing.alias("choice"),
                     F.lit(None).cast("boolean").alias("selected"), nothing.alias("remarks"),
                     F.expr("variant_get(value, '$', 'string')").alias("answer")))
    level = choices(entries, "try_variant_get(value, '$', 'array<variant>')", F.col("path"), nothing)
    while True:
        table = table.unionByName(level.select(
            "survey_id", "respondent", "path", "parent_choice", field("value", "string").alias("choice"),
            field("selected", "boolean").alias("selected"), field("remarks", "string").alias("remarks"),
            nothing.alias("answer")))
        level = choices(level, "try_variant_get(c, '$.options', 'array<variant>')", F.concat("path", F.lit(".options")),
                        field("value", "string"))
        if not level.take(1):
            return table
