"""Agent attribution: the first agent to obtain form 3 and form 5 for each unit.

The earliest ``obtained_at`` wins and ties go to the least agent number. This
is a grouped minimum over ``(obtained_at, agent_no)``, so Spark keeps one
candidate per unit and form per partition before shuffling; a unit with a
very large number of forms never lands whole in one task, and re-delivered
events change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatekit.functions.text import is_blank, rtrim_spaces, trim_spaces
from estatekit.operators.reporting import dedupe_activity, unit_advertisements

# The form types that carry attribution: form 3 and form 5.
ATTRIBUTION_FORMS = (3, 5)


def _first(form: int, when: Column | None = None):
    of_form = F.col("form_type") == F.lit(form)
    cand = F.when(of_form if when is None else of_form & when, F.struct("obtained_at", "agent_no"))
    return F.min(cand)["agent_no"]


def usable_events(events: DataFrame, *more: str) -> DataFrame:
    """The form 3 and form 5 events that name a unit and an agent."""
    return (events.select("cuntcode", "form_type", "agent_no", "obtained_at", *more)
            .where(F.col("cuntcode").isNotNull() & F.col("agent_no").isNotNull()
                   & F.col("form_type").isin(*ATTRIBUTION_FORMS)))


def first_agent_per_unit(events: DataFrame) -> DataFrame:
    """``cuntcode, FirstForm3AgentNo, FirstForm5AgentNo`` per unit with any such form."""
    return (usable_events(events).groupBy("cuntcode")
            .agg(_first(3).alias("FirstForm3AgentNo"), _first(5).alias("FirstForm5AgentNo")))


def advertised_units(posts: DataFrame, key: str = "cuntcode") -> DataFrame:
    """Distinct advertised units with the number of distinct advertisements."""
    return (posts.select(key, "post_id").where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count_distinct("post_id").alias("posts")))


# Frequent units are looked for among this many; a task of a join on units takes about this many rows of one.
FREQUENT_UNITS = 1000
ROWS_A_TASK = 1_000_000


def unit_spread(left: DataFrame, key: str = "cuntcode", rows_a_task: int = ROWS_A_TASK) -> dict[str, int]:
    """Over how many tasks to spread each frequent unit's rows, by its measured number of rows.

    A sketch of one column counts the most frequent units; only those with more
    than one task's rows are returned, at most FREQUENT_UNITS.
    """
    top = left.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {FREQUENT_UNITS}, {10 * FREQUENT_UNITS})")).first()[0]
    return {r["item"]: -(-r["count"] // rows_a_task) for r in top or [] if r["count"] > rows_a_task}


def keep_advertised(left: DataFrame, posts: DataFrame, key: str = "cuntcode",
                    spread: dict[str, int] | None = None) -> DataFrame:
    """Left rows whose unit is advertised; repeats kept, no columns added.

    A semi-join against the distinct advertised keys: the many posts of one
    unit collapse map-side and never multiply left rows. NULL never matches.
    ``spread`` comes from :func:`unit_spread` where a unit may have very many left
    rows: such a unit's key is repeated under as many numbers as its rows need
    tasks, and each of the rows takes one of them.
    """
    keys = posts.select(key).where(F.col(key).isNotNull()).distinct()
    if not spread:
        return left.join(keys, key, "left_semi").select(*left.columns)
    shares = F.create_map(*[F.lit(x) for item in spread.items() for x in item])
    parts = F.coalesce(shares[F.col(key)], F.lit(1))
    keys = keys.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    spread_out = left.withColumn("_part", F.pmod(F.xxhash64(*left.columns), parts).cast("int"))
    return spread_out.join(keys, [key, "_part"], "left_semi").select(*left.columns)


def form_event_quarantine(events: DataFrame, units: DataFrame) -> DataFrame:
    """Form events unusable for attribution, one row per event with the first reason."""
    known = units.select("cuntcode", F.lit(True).alias("_known"))
    reason = (F.when(F.col("cuntcode").isNull(), "no_unit")
              .when(F.col("_known").isNull(), "unknown_unit")
              .when(F.col("agent_no").isNull() | is_blank("agent_no"), "no_agent")
              .when(F.col("form_type").isNull(), "no_form")
              .when(~F.col("form_type").isin(*ATTRIBUTION_FORMS), "other_form"))
    return (events.select("event_id", "cuntcode", "agent_no", "form_type")
            .join(known, "cuntcode", "left")
            .select("event_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


def agent_first_form_counts(first_agents: DataFrame) -> DataFrame:
    """Per agent: units where they were first for form 3, form 5, and both."""
    both = F.col("FirstForm3AgentNo") == F.col("FirstForm5AgentNo")
    firsts = first_agents.select(F.explode(F.array(
        F.struct(F.col("FirstForm3AgentNo").alias("agent_no"), F.lit(3).alias("form"),
                 F.coalesce(both, F.lit(False)).alias("both")),
        F.struct(F.col("FirstForm5AgentNo").alias("agent_no"), F.lit(5).alias("form"),
                 F.lit(False).alias("both")))).alias("f")).select("f.*")
    return (firsts.where(F.col("agent_no").isNotNull())
            .groupBy("agent_no")
            .agg(F.count(F.when(F.col("form") == 3, True)).alias("form3_units"),
                 F.count(F.when(F.col("form") == 5, True)).alias("form5_units"),
                 F.count(F.when(F.col("both"), True)).alias("both_units")))


# Output columns of the scoring feed, with the declared text widths.
FEED_COLUMNS = (
    ("cuntcode", "VARCHAR(40)"),
    ("StatusCategory", "SMALLINT"),
    ("StatusCategoryName", "VARCHAR(40)"),
    ("FirstForm3AgentNo", "VARCHAR(32)"),
    ("FirstForm5AgentNo", "VARCHAR(32)"),
    ("OnlyTrustForm3AgentNo", "VARCHAR(32)"),
    ("OnlyTrustForm5AgentNo", "VARCHAR(32)"),
    ("KeyAgentNo", "VARCHAR(32)"),
)


def agent_feed(first_agents: DataFrame, units: DataFrame, posts: DataFrame) -> DataFrame:
    """Attribution of advertised units joined with the unit's status and agents."""
    attrs = units.select(
        "cuntcode",
        F.col("status_category").cast("smallint").alias("StatusCategory"),
        F.col("status_category_name").alias("StatusCategoryName"),
        F.col("only_trust_form3_agent_no").alias("OnlyTrustForm3AgentNo"),
        F.col("only_trust_form5_agent_no").alias("OnlyTrustForm5AgentNo"),
        F.col("key_agent_no").alias("KeyAgentNo"))
    advertised = keep_advertised(first_agents, posts)
    return (advertised.join(attrs, "cuntcode")
            .select(*[name for name, _ in FEED_COLUMNS]))


def feed_changes(events: DataFrame, units: DataFrame, posts: DataFrame, earlier: dt.datetime) -> DataFrame:
    """Units whose first form 3 or form 5 agent differs between two loads of the feed.

    The earlier load saw only events and activity recorded before ``earlier``,
    the later one sees all rows. Both states come from one pass: an event obtained
    long ago but recorded late can replace a first agent. NULL is a value.
    ``in_earlier_load`` tells a changed unit from a newly fed one.
    """
    before = lambda column: F.col(column) < F.lit(f"{earlier:%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")
    agents = (usable_events(events, "recorded_at").groupBy("cuntcode")
              .agg(F.bool_or(before("recorded_at")).alias("had_agents"),
                   *[_first(form, seen).alias(f"{age}_form{form}_agent") for form in ATTRIBUTION_FORMS
                     for age, seen in (("old", before("recorded_at")), ("new", None))]))
    advertised = (posts.where(F.col("cuntcode").isNotNull()).groupBy("cuntcode")
                  .agg(F.bool_or(before("loaded_at")).alias("was_advertised")))
    fed = F.coalesce(F.col("had_agents") & F.col("was_advertised"), F.lit(False))
    old = {f"old_form{form}_agent": F.when(F.col("in_earlier_load"), F.col(f"old_form{form}_agent"))
           for form in ATTRIBUTION_FORMS}
    same = [F.col(f"old_form{form}_agent").eqNullSafe(F.col(f"new_form{form}_agent")) for form in ATTRIBUTION_FORMS]
    return (agents.join(advertised, "cuntcode").join(units.select("cuntcode"), "cuntcode", "left_semi")
            .withColumn("in_earlier_load", fed).withColumns(old).where(~(same[0] & same[1]))
            .select("cuntcode", "in_earlier_load", "old_form3_agent", "new_form3_agent",
                    "old_form5_agent", "new_form5_agent"))


# An agent's roles at a unit: the scorecard's count and the feed's column.
AGENT_ROLES = {
    "first_form3_units": "FirstForm3AgentNo", "first_form5_units": "FirstForm5AgentNo",
    "only_trust_form3_units": "OnlyTrustForm3AgentNo", "only_trust_form5_units": "OnlyTrustForm5AgentNo",
    "key_units": "KeyAgentNo",
}


def agent_scorecard(feed: DataFrame, posts: DataFrame) -> DataFrame:
    """Per agent, the advertised units held in each role and how those units' advertisements do.

    A unit counts once for an agent, whatever roles they have there, and in full for
    each of its agents. Advertisements are reduced per unit before agents are attached.
    """
    named = F.array_distinct(F.array_compact(F.array(*AGENT_ROLES.values())))
    held = (feed.select("cuntcode", *AGENT_ROLES.values(), F.explode(named).alias("agent_no"))
            .select("cuntcode", "agent_no", *[F.coalesce(F.col(column) == F.col("agent_no"), F.lit(False))
                                              .cast("bigint").alias(role) for role, column in AGENT_ROLES.items()]))
    # A row without an advertisement stands for the unit itself, so it carries the units' counts.
    is_ad = F.col("post_id").isNotNull()
    per_ad = (unit_advertisements(posts).join(held, "cuntcode").groupBy("agent_no", "post_id")
              .agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("units"),
                   *[F.sum(role).alias(role) for role in AGENT_ROLES]))
    return (per_ad.groupBy("agent_no")
            .agg(*[F.sum(F.when(~is_ad, F.col(c))).alias(c) for c in ("units", *AGENT_ROLES)],
                 F.count("post_id").alias("ads"),
                 F.coalesce(F.sum(F.when(is_ad, F.col("hits"))), F.lit(0)).cast("bigint").alias("hits"))
            .withColumn("hit_rate", F.col("hits").cast("double") / F.col("ads").cast("double")))


def advertised_without_form(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Advertisements that ran before any agent had obtained a form 3 or form 5 for the unit.

    One row per advertisement and unit with such activity. ``covered_from`` is the time of
    the unit's first form, NULL if there is none; activity at that very time is covered.
    """
    covered = usable_events(events).groupBy("cuntcode").agg(F.min("obtained_at").alias("covered_from"))
    open_ = F.coalesce(F.col("activity_ts") < F.col("covered_from"), F.lit(True))
    when_open = lambda column: F.when(open_, F.col(column))
    return (dedupe_activity(posts.select("activity_id", "post_id", "cuntcode", "activity_ts", "hits"))
            .join(covered, "cuntcode", "left").groupBy("post_id", "cuntcode", "covered_from")
            .agg(F.count(F.lit(1)).alias("activities"), F.count(when_open("activity_id")).alias("uncovered_activities"),
                 F.min(when_open("activity_ts")).alias("first_uncovered_at"),
                 F.max(when_open("activity_ts")).alias("last_uncovered_at"),
                 F.coalesce(F.sum(when_open("hits")), F.lit(0)).cast("bigint").alias("uncovered_hits"))
            .where("uncovered_activities > 0"))


def duplicate_flats(units: DataFrame, events: DataFrame, posts: DataFrame) -> DataFrame:
    """Flats that are registered under several unit codes, with each code's and the whole flat's figures.

    Codes name the same flat if building, floor and flat agree apart from outer spaces.
    The flat's first agents are the earliest over all its codes; an advertisement that
    names several of them counts once in ``flat_ads``.
    """
    place = {"centabldg": rtrim_spaces("centabldg"), "Floor": trim_spaces("y_axis"), "Flat": trim_spaces("x_axis")}
    flat, keys = Window.partitionBy(*place), list(place)
    codes = (units.select("cuntcode", *[c.alias(name) for name, c in place.items()])
             .where(" AND ".join(f"{c} <> ''" for c in place))
             .withColumn("codes", F.count(F.lit(1)).over(flat)).where("codes > 1"))
    first = {form: F.min(F.when(F.col("form_type") == form, F.struct("obtained_at", "agent_no"))) for form in ATTRIBUTION_FORMS}
    firsts = usable_events(events).groupBy("cuntcode").agg(*[c.alias(f"form{form}") for form, c in first.items()])
    shown = posts.select("cuntcode", "post_id").join(codes, "cuntcode").select("cuntcode", *keys, "post_id").distinct()
    per_code = shown.groupBy("cuntcode").agg(F.count(F.lit(1)).alias("ads"))
    per_flat = shown.groupBy(*keys).agg(F.count_distinct("post_id").alias("flat_ads"))
    none = F.lit(0).cast("bigint")
    return (codes.join(firsts, "cuntcode", "left").join(per_code, "cuntcode", "left").join(per_flat, keys, "left")
            .select("cuntcode", *keys, "codes", *[F.col(f"form{form}.agent_no").alias(f"form{form}_agent") for form in first],
                    *[F.min(f"form{form}").over(flat)["agent_no"].alias(f"flat_form{form}_agent") for form in first],
                    F.coalesce("ads", none).alias("ads"), F.coalesce("flat_ads", none).alias("flat_ads")))
