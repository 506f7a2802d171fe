"""Area hierarchy: unit -> building -> estate -> area (HMA) -> district -> territory.

The raw building-to-area table is dirty: a child may name several parents.
Repair picks, for each child, the greatest parent among the raw rows and
rewrites every row by chaining those choices from the building upwards. The
repaired rows are then joined with the unit, building and estate masters into
a flat thirteen-column unit dimension.

All maps are ordinary grouped aggregates and all links are equi-joins, so
Spark sizes every join at run time (broadcast when a map turns out small,
sort-merge otherwise) and splits skewed partitions with adaptive execution.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatekit.functions.text import (
    CATCH_ALL_AREA, UNASSIGNED_STREET, area_label, estate_chinese_name, estate_english_name, rtrim_spaces,
    street_label, street_label_keep_street,
)

# Column names of the staged hierarchy snapshot, in source order.
HIERARCHY_COLUMNS = ("centaest", "centabldg", "hma_code", "hma", "street", "district", "terr")

# Column names of the published unit dimension, in order.
DIMENSION_COLUMNS = (
    "cuntcode", "Floor", "Flat", "cblgcode", "BuildingChName", "BuildingEnName",
    "cestcode", "EstateChName", "EstateEnName", "Street", "HMA", "District", "Territory",
)

# Copies of a row that are dealt to a task together, and how many rows a task expands on average.
COPIES_PER_BLOCK = 100_000
COPIES_PER_TASK = 5_000_000

# Drill-down order of the dimension, coarsest first.
DRILLDOWN_KEYS = ("Territory", "District", "HMA", "Street", "cestcode", "cblgcode", "cuntcode")


def stage_snapshot(raw: DataFrame, names: Sequence[str] = HIERARCHY_COLUMNS) -> DataFrame:
    """Take the raw table's first seven columns by position under fixed names.

    The two fixed-width codes (estate, building) are right-trimmed; everything
    else, NULLs included, is copied unchanged. Repeated rows stay repeated.
    """
    cols = raw.columns[:7]
    if len(cols) < 7:
        raise ValueError("the hierarchy source needs at least seven columns")
    exprs = []
    for i, (src, name) in enumerate(zip(cols, names)):
        c = F.col(f"`{src}`").cast("string")
        exprs.append((rtrim_spaces(c) if i < 2 else c).alias(name))
    return raw.select(*exprs)


def resolve_parent(df: DataFrame, child: str, parent: str) -> DataFrame:
    """One row per child (NULL is a group) with its greatest non-NULL parent."""
    return df.groupBy(child).agg(F.max(parent).alias(parent))


def area_names(df: DataFrame) -> DataFrame:
    """Distinct (area code, area name) pairs; NULLs count as values."""
    return df.select("hma_code", "hma").distinct()


def building_ancestors(snapshot: DataFrame) -> DataFrame:
    """Each building's estate, area code, district and territory by the four repair maps.

    The maps are chained upwards; after a NULL, everything above it is NULL too.
    """
    return (resolve_parent(snapshot, "centabldg", "centaest")
            .join(resolve_parent(snapshot, "centaest", "hma_code"), "centaest", "left")
            .join(resolve_parent(snapshot, "hma_code", "district"), "hma_code", "left")
            .join(resolve_parent(snapshot, "district", "terr"), "district", "left"))


def repair_hierarchy(snapshot: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rewrite each row's ancestors from the four repair maps.

    estate = building's map value, area code = estate's, district = area
    code's, territory = district's; each map is built from the raw rows. The
    row keeps its building and street and gains one row per name of its area
    code. Rows whose estate, area code or district resolve to NULL are dropped;
    a NULL territory is kept. Repeated rows are not merged. Columns named in
    ``carry`` (e.g. a row weight) pass through from each input row.
    """
    # The maps are chained first, so the raw rows take part in one join only.
    ancestors = (building_ancestors(snapshot).where("hma_code IS NOT NULL AND district IS NOT NULL")
                 .join(area_names(snapshot), "hma_code"))
    return (snapshot.select("centabldg", "street", *carry)
            .join(ancestors, "centabldg")
            .select(*HIERARCHY_COLUMNS, *carry))


def hierarchy_changes(snapshot: DataFrame) -> DataFrame:
    """For every raw row, its ancestors before and after the repair, and which of them differ.

    NULL is a value of its own. ``dropped`` marks rows that the repair leaves
    out. An area code with several names does not repeat a row here.
    """
    parents = {"centaest": "estate", "hma_code": "area", "district": "district", "terr": "territory"}
    rows = snapshot.withColumn("hma_code", rtrim_spaces("hma_code"))
    repaired = building_ancestors(rows).select("centabldg", *[F.col(c).alias(f"new_{c}") for c in parents])
    compared = [c for old, label in parents.items() for c in (
        F.col(old), F.col(f"new_{old}"), (~F.col(old).eqNullSafe(F.col(f"new_{old}"))).alias(f"{label}_changed"))]
    return (rows.select("centabldg", *parents).join(repaired, "centabldg", "left")
            .select("centabldg", *compared,
                    (F.col("new_hma_code").isNull() | F.col("new_district").isNull()).alias("dropped")))


def estate_names(buildings: DataFrame, estates: DataFrame) -> DataFrame:
    """Chinese and English estate-plus-phase names per building."""
    b = buildings.select(rtrim_spaces("centaest").alias("centaest"), "centabldg", "c_phase", "e_phase")
    e = estates.select(rtrim_spaces("centaest").alias("centaest"), "c_estate", "e_estate")
    return (b.join(e, "centaest")
            .select("centabldg",
                    estate_chinese_name("c_estate", "c_phase").alias("EstateChName"),
                    estate_english_name("e_estate", "e_phase").alias("EstateEnName")))


def dimension_labels(snapshot: DataFrame) -> DataFrame:
    """Street and area display labels per distinct (street, area, district)."""
    return (snapshot.select("street", "hma", "district").distinct()
            .select("street", "hma", "district",
                    street_label("street", "hma", "district").alias("street_label"),
                    area_label("hma", "district").alias("hma_label")))


# The dimension's columns, over the joined columns of units, buildings, estates and repaired rows.
_AREA = f"CASE WHEN hma = '{CATCH_ALL_AREA}' THEN concat('{CATCH_ALL_AREA}(', district, ')') ELSE hma END"
DIMENSION_OUTPUTS = {
    "cuntcode": "cuntcode", "Floor": "trim(y_axis)", "Flat": "trim(x_axis)",
    "cblgcode": "cblgcode", "BuildingChName": "trim(c_property)", "BuildingEnName": "trim(e_property)",
    "cestcode": "cestcode",
    "EstateChName": "ltrim(concat(trim(c_estate), trim(c_phase)))",
    "EstateEnName": "ltrim(concat(trim(e_estate), ' ', trim(e_phase)))",
    "Street": f"CASE WHEN rtrim(street) IN ('', '{UNASSIGNED_STREET}') "
              f"THEN concat('{UNASSIGNED_STREET}(', district, ')') ELSE {_AREA} END",
    "HMA": _AREA, "District": "district", "Territory": "terr",
}


def flatten_hierarchy(units: DataFrame, buildings: DataFrame, estates: DataFrame,
                      repaired: DataFrame, keep_street: bool = False) -> DataFrame:
    """Join units, buildings, estates and the repaired hierarchy into the dimension.

    A unit appears once per repaired row matching both its building and the
    building's estate; units without a full chain are left out (see
    :func:`units_dropped`). ``keep_street=True`` shows the real street name
    instead of the area name in ``Street``.
    """
    building, estate = rtrim_spaces("centabldg").alias("building"), rtrim_spaces("centaest").alias("estate")
    joined = (units.select(building, "cuntcode", "y_axis", "x_axis")
              .join(buildings.select(building, estate, "cblgcode", "c_property", "e_property", "c_phase", "e_phase"),
                    "building")
              .join(estates.select(estate, "cestcode", "c_estate", "e_estate"), "estate")
              .join(repaired.select(building, estate, "street", "hma", "district", "terr"), ["building", "estate"]))
    outputs = {name: F.expr(sql) for name, sql in DIMENSION_OUTPUTS.items()}
    if keep_street:
        outputs["Street"] = street_label_keep_street("street", "hma", "district")
    return joined.select(*[column.alias(name) for name, column in outputs.items()])


def one_row_per_unit(dimension: DataFrame) -> DataFrame:
    """The dimension with one of each unit's rows, unchanged: the one with the greatest area name.

    Ties go to the greatest street, then to the greatest value of the other columns in
    order. NULL is less than any text.
    """
    order = ["HMA", "Street", *[c for c in DIMENSION_COLUMNS if c not in ("cuntcode", "HMA", "Street")]]
    return (dimension.groupBy("cuntcode").agg(F.max(F.struct(*order)).alias("kept"))
            .select("cuntcode", "kept.*").select(*DIMENSION_COLUMNS))


def units_dropped(units: DataFrame, buildings: DataFrame, estates: DataFrame,
                  repaired: DataFrame) -> DataFrame:
    """Units the dimension leaves out, with the first missing link.

    ``no_building``: no building master row; ``no_estate``: the building's
    estate has no master row; ``no_hierarchy``: no repaired row for that
    building and estate.
    """
    u = units.select("cuntcode", "centabldg", rtrim_spaces("centabldg").alias("_b"))
    b = buildings.select(rtrim_spaces("centabldg").alias("_b"), rtrim_spaces("centaest").alias("_e"),
                         F.lit(True).alias("_has_b"))
    e = estates.select(rtrim_spaces("centaest").alias("_e"), F.lit(True).alias("_has_e"))
    r = (repaired.select(rtrim_spaces("centabldg").alias("_b"), rtrim_spaces("centaest").alias("_e"))
         .distinct().withColumn("_has_r", F.lit(True)))
    reason = (F.when(F.col("_has_b").isNull(), "no_building")
              .when(F.col("_has_e").isNull(), "no_estate")
              .when(F.col("_has_r").isNull(), "no_hierarchy"))
    return (u.join(b, "_b", "left")
            .join(e, "_e", "left")
            .join(r, ["_b", "_e"], "left")
            .select("cuntcode", "centabldg", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def drilldown_counts(dimension: DataFrame) -> DataFrame:
    """Units and rows per (Territory, District, HMA); NULLs are values."""
    return (dimension.groupBy("Territory", "District", "HMA")
            .agg(F.count_distinct("cuntcode").alias("units"),
                 F.count(F.lit(1)).alias("dim_rows")))


def bag_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when two DataFrames hold the same rows with the same multiplicities.

    One shuffle: rows are tagged +1 / -1, grouped on every column, and any
    non-zero balance is a difference.
    """
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("_w"))
              .unionByName(b.select(*cols, F.lit(-1).alias("_w"))))
    return (tagged.groupBy(*cols).agg(F.sum("_w").alias("_w"))
            .where(F.col("_w") != 0).limit(1).count() == 0)


def expand_copies(counted: DataFrame, count: str) -> DataFrame:
    """Each row as often as its ``count`` column says, without that column.

    Copies are dealt to tasks in blocks before they are made, so neither a frequent
    row nor few distinct ones leave the work to one task. ``counted`` is read twice.
    """
    total = counted.agg(F.sum(count)).first()[0] or 0
    n, block = F.col(count), F.col("_block")
    blocks = (counted.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / COPIES_PER_BLOCK))))
              .withColumn(count, F.least(n - block * COPIES_PER_BLOCK, F.lit(COPIES_PER_BLOCK).cast("bigint")))
              .repartition(max(1, math.ceil(total / COPIES_PER_TASK))))
    return (blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), n)))
            .drop("_copy", "_block", count))


def repair_until_stable(snapshot: DataFrame, max_rounds: int = 10) -> DataFrame:
    """Repeat :func:`repair_hierarchy` on its own output until it stops changing.

    Round k+1 repairs round k's rows as if they were the raw table. Stops
    after the first round whose output equals its input as a bag (codes
    compared right-trimmed), or after ``max_rounds``; adds ``rounds`` to every
    row.

    The repair maps depend only on which rows exist (greatest values and
    distinct name pairs), never on how often, so each round works on distinct
    rows with a count ``_n``; an area code with two names doubles the count,
    not the data. Rounds are checkpointed to the shared checkpoint folder so
    the plan does not grow, and copies are expanded once at the end.
    """
    from estatekit.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(snapshot.sparkSession)
    cols = list(HIERARCHY_COLUMNS)
    current = (snapshot.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
               .checkpoint(eager=True))
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        repaired = (repair_hierarchy(current, carry=("_n",))
                    .groupBy(*cols).agg(F.sum("_n").alias("_n"))
                    .checkpoint(eager=True))
        stable = bag_equal(repaired, current)
        current = repaired
        if stable:
            break
    return expand_copies(current, "_n").withColumn("rounds", F.lit(rounds).cast("int"))
