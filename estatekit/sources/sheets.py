"""Reading change lists from headed text sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The change list's columns, in the order of the sheets.
CHANGE_SHEET_SCHEMA = ("seq bigint, branch string, adv_num string, estate_name string, agent_no string, "
                       "request_date string, remark string, video_id string")


def read_change_sheets(spark: SparkSession, path: str, schema: str = CHANGE_SHEET_SCHEMA) -> DataFrame:
    """All rows of the UTF-8 CSV sheets under ``path``, with every cell as it was typed.

    Text cells keep leading zeros, outer spaces, quotes and line breaks; only an empty
    cell is NULL. A sheet whose header differs from ``schema``, for instance one
    without its sequence column, fails the read, and so does a sequence that isn't a
    number: a change list without its order can't be applied. Rows end with a line
    feed; each sheet is read whole by one task, since cells may span lines.
    """
    return (spark.read.schema(schema)
            .options(header=True, enforceSchema=False, multiLine=True, mode="FAILFAST", encoding="UTF-8", lineSep="\n",
                     quote='"', escape='"', nullValue="", emptyValue="",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(path))
