"""Set-based updates driven by a change list: the listing-video compliance text.

A change list (a sheet of property numbers and video ids, in sheet order
``seq``) asks for every listed video to carry its property number in the
title and its shoot and advertisement dates in the description. Instead of
one UPDATE per sheet row, the listings are grouped per video (ordered by
``seq``), joined once to the videos and menus, and every column is rewritten
with ``when(matched, new).otherwise(old)``. The result is a full new snapshot
of the table: unlisted and ineligible rows pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatekit.functions.dates import iso_date
from estatekit.functions.text import is_blank

# Text appended to listing videos, as required by the regulator:
# "拍攝日期" is the shoot date, "廣告日期" the advertisement date,
# "物業編號" the property number. CR is U+000D on its own (no line feed).
CR = "\r"
SHOOT_DATE_LABEL = "拍攝日期: "
AD_DATE_LABEL = "廣告日期: "
PROPERTY_NUMBER_LABEL = "物業編號: "

VIDEO_COLUMNS = ("video_id", "menu_id", "type", "code", "shoot_date", "video_title", "video_description")


def is_eligible(type_col: str = "type", code_col: str = "code") -> Column:
    """Type 0 and a code that is not blank; NULL type or code fails."""
    return F.coalesce((F.col(type_col) == 0) & ~is_blank(code_col), F.lit(False))


def eligible_videos(video: DataFrame) -> DataFrame:
    return video.where(is_eligible())


def description_annotation(shoot_date, video_date) -> Column:
    """CR CR shoot date CR advertisement date; NULL if either date is NULL."""
    return F.concat(F.lit(CR + CR + SHOOT_DATE_LABEL), iso_date(shoot_date),
                    F.lit(CR + AD_DATE_LABEL), iso_date(video_date))


def title_annotation(adv_num) -> Column:
    return F.concat(F.lit(" (" + PROPERTY_NUMBER_LABEL), adv_num, F.lit(")"))


def annotate_descriptions(video: DataFrame, menu: DataFrame) -> DataFrame:
    """The description with one annotation appended, for videos with a menu row."""
    return (video.select("video_id", "menu_id", "shoot_date", "video_description")
            .join(menu.select("menu_id", "video_date"), "menu_id")
            .select("video_id", F.concat(F.col("video_description"),
                                         description_annotation("shoot_date", "video_date"))
                    .alias("new_description")))


def read_change_list(sheet: DataFrame, seq_pos: int = 0, number_pos: int = 2,
                     video_pos: int = 7) -> tuple[DataFrame, DataFrame]:
    """Take sheet order, property number and video id by column position.

    Returns ``(accepted, rejected)``: rows with both fields present, and the
    others (kept apart, never silently dropped). Values stay as stored.
    """
    cols = sheet.columns
    rows = sheet.select(F.col(f"`{cols[seq_pos]}`").cast("bigint").alias("seq"),
                        F.col(f"`{cols[number_pos]}`").cast("string").alias("adv_num"),
                        F.col(f"`{cols[video_pos]}`").cast("string").alias("video_id"))
    complete = F.col("adv_num").isNotNull() & F.col("video_id").isNotNull()
    return rows.where(complete), rows.where(~complete)


def listings_per_video(changes: DataFrame) -> DataFrame:
    """Each video's property numbers in sheet order, as one array per video."""
    return (changes.groupBy("video_id")
            .agg(F.array_sort(F.collect_list(F.struct("seq", "adv_num"))).alias("listings")))


def _titles_suffix(listings: Column) -> Column:
    return F.array_join(F.transform(listings, lambda x: title_annotation(x["adv_num"])), "")


def annotate_titles(video: DataFrame, changes: DataFrame) -> DataFrame:
    """The title with one property-number note per listing, in sheet order."""
    listed = listings_per_video(changes.where(F.col("adv_num").isNotNull()))
    return (video.select("video_id", "video_title").join(listed, "video_id")
            .select("video_id", F.concat("video_title", _titles_suffix(F.col("listings")))
                    .alias("new_title")))


def _with_menu(video: DataFrame, menu: DataFrame) -> DataFrame:
    return video.join(menu.select("menu_id", "video_date", F.lit(True).alias("_has_menu")),
                      "menu_id", "left")


def compliance_text(video: DataFrame, menu: DataFrame, changes: DataFrame) -> DataFrame:
    """``video_id, title_note, description_note`` of every listed, eligible video with a menu row.

    Built from ids, dates and the change list alone. The description's note is NULL if
    the shoot date or the advertisement date is.
    """
    short = video.where(is_eligible()).select("video_id", "menu_id", "shoot_date")
    return (listings_per_video(changes).join(short, "video_id").join(menu.select("menu_id", "video_date"), "menu_id")
            .select("video_id", _titles_suffix(F.col("listings")).alias("title_note"),
                    F.repeat(description_annotation("shoot_date", "video_date"), F.size("listings"))
                    .alias("description_note")))


def update_videos(video: DataFrame, menu: DataFrame, changes: DataFrame, keep_on_null: bool = False) -> DataFrame:
    """Apply the compliance text to every listed, eligible video with a menu row.

    ``changes`` holds accepted change-list rows ``(seq, adv_num, video_id)``.
    A video listed k times gets k title notes and k description notes, in
    ``seq`` order (so a rerun on the output appends again). A missing date makes the
    new description NULL, or leaves it as it was with ``keep_on_null``; the title
    still changes. Row count and all other rows are unchanged. The notes are settled
    first, so each video's long text takes part in one join only.
    """
    notes = compliance_text(video, menu, changes).withColumn("listed", F.lit(True))
    described = F.concat("video_description", "description_note")
    new = {"video_title": F.concat("video_title", "title_note"),
           "video_description": F.coalesce(described, "video_description") if keep_on_null else described}
    return (video.join(notes, "video_id", "left")
            .withColumns({c: F.when(F.col("listed"), text).otherwise(F.col(c)) for c, text in new.items()})
            .select(*VIDEO_COLUMNS))


_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATES_BLOCK = f"{CR}{CR}{SHOOT_DATE_LABEL}{_DATE}{CR}{AD_DATE_LABEL}{_DATE}"
_NUMBER_MARK = rf" \({PROPERTY_NUMBER_LABEL}[^()]*\)"


def clean_up_notes(video: DataFrame) -> DataFrame:
    """Leave each video's dates and property numbers in its text once, after repeated updates stacked them.

    The last pair of dates stays, and the first mention of each property number. All
    other text stays as it is.
    """
    marks = F.regexp_extract_all("video_title", F.lit(f"({_NUMBER_MARK})"), F.lit(1))
    between = F.split("video_title", _NUMBER_MARK, -1)
    first = F.transform(marks, lambda mark, i: F.concat(
        F.when(F.array_position(marks, mark) == i + 1, mark).otherwise(""), F.get(between, i + 1)))
    return video.withColumns({
        "video_description": F.regexp_replace("video_description", f"(?s){_DATES_BLOCK}(?=.*{_DATES_BLOCK})", ""),
        "video_title": F.concat(F.get(between, F.lit(0)), F.array_join(first, ""))}).select(*VIDEO_COLUMNS)


def compliance_gaps(updated: DataFrame, menu: DataFrame, changes: DataFrame) -> DataFrame:
    """Eligible videos whose text still lacks the property number or one of their present dates.

    ``updated`` is the video table after the update. A note with other dates doesn't
    count, nor does a note when the date itself is missing. ``listed`` tells whether
    the change list names the video.
    """
    lacks = lambda text, wanted: ~F.coalesce(F.contains(F.col(text), wanted), F.lit(False))
    gaps = {"no_number": lacks("video_title", F.lit("(" + PROPERTY_NUMBER_LABEL)),
            "no_shoot_date": lacks("video_description", F.concat(F.lit(SHOOT_DATE_LABEL), iso_date("shoot_date"))),
            "no_video_date": lacks("video_description", F.concat(F.lit(AD_DATE_LABEL), iso_date("video_date")))}
    dates = (updated.where(is_eligible()).select("video_id", "menu_id").join(menu.select("menu_id", "video_date"), "menu_id")
             .join(changes.select("video_id", F.lit(True).alias("listed")).distinct(), "video_id", "left")
             .select("video_id", "video_date", F.coalesce("listed", F.lit(False)).alias("listed")))
    return (updated.join(dates, "video_id").withColumns(gaps).where(" OR ".join(gaps))
            .select("video_id", "listed", *gaps, "video_title", "video_description"))


def video_update_audit(video: DataFrame, menu: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Per change-list row: ``applied`` or the first reason it was not."""
    v = _with_menu(video.select("video_id", "menu_id", "type", "code"), menu) \
        .select("video_id", is_eligible().alias("_eligible"),
                F.coalesce("_has_menu", F.lit(False)).alias("_menu_ok"), F.lit(True).alias("_known"))
    outcome = (F.when(F.col("video_id").isNull() | F.col("adv_num").isNull(), "null_field")
               .when(F.col("_known").isNull(), "unknown_video")
               .when(~F.col("_eligible"), "ineligible")
               .when(~F.col("_menu_ok"), "no_menu")
               .otherwise("applied"))
    return (sheet_rows.select("seq", "video_id", "adv_num").join(v, "video_id", "left")
            .select("seq", "video_id", outcome.alias("outcome")))


def preview(df: DataFrame, n: int = 100, order_by: str | None = None) -> DataFrame:
    """Any ``n`` rows for a quick look (the least keys when ``order_by`` is given)."""
    return (df.orderBy(order_by) if order_by else df).limit(n)
