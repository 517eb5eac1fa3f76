"""Parse pages of a channel's uploads playlist. A listing is one paginated fetch of a playlist."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.json_values import as_array, as_string, get_path, parse_json
from reelmill.operators.ordered import with_running_total
from reelmill.operators.rows import evaluate_once, last_per_key, top_n_per_key

LISTING_KEY = ["playlist_id", "listed_at"]


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add `items` (entries with an ID and a title) and `dropped` (indices of the other entries).

    Both are null if the body cannot be parsed. `continues` is true if it has a next page token.
    """

    def parse_item(item: Column, index: Column) -> Column:
        return F.struct(
            index.alias("place"),
            as_string(get_path(item, ".contentDetails.videoId")).alias("video_id"),
            as_string(get_path(item, ".snippet.title")).alias("title"),
        )

    def is_valid(item: Column) -> Column:
        return item["video_id"].isNotNull() & item["title"].isNotNull()

    parsed_df = evaluate_once(
        pages_df, "_body", parse_json(F.col("body"), ["items", "nextPageToken"])
    )
    parsed_items = F.transform(as_array(F.col("_body.items")), parse_item)
    return evaluate_once(parsed_df, "_listed", parsed_items).select(
        *pages_df.columns,
        (as_string(F.col("_body.nextPageToken")) != "")
        .eqNullSafe(True)
        .alias("continues"),
        F.filter("_listed", is_valid).alias("items"),
        F.filter("_listed", lambda item: ~is_valid(item))["place"].alias("dropped"),
    )


def page_quarantine_reason() -> Column:
    """Return the quarantine reason for a parsed page, or null if the page is valid."""
    reason = F.concat(
        F.lit("items without id or title: "), F.col("dropped").cast("string")
    )
    return F.when(F.col("items").isNull(), "unreadable page").when(
        F.size("dropped") > 0, reason
    )


def get_listing_items(parsed_df: DataFrame, watch_url: str) -> DataFrame:
    """Return each listing's items with zero-based positions across its pages."""
    pages_df = with_running_total(
        get_non_empty_pages(parsed_df), LISTING_KEY, ["page_no"], F.size("items")
    )
    return _explode_items(pages_df, watch_url)


def get_first_items(parsed_df: DataFrame, min_items: int, watch_url: str) -> DataFrame:
    """Return each listing's first items, taking whole pages until `min_items` is reached."""
    # Each page has at least one item, so only the first `min_items` pages can be needed.
    first_pages_df = top_n_per_key(
        get_non_empty_pages(parsed_df), LISTING_KEY, ["page_no"], min_items
    )
    window = (
        Window.partitionBy(*LISTING_KEY).orderBy("page_no").rowsBetween(-min_items, -1)
    )
    totals_df = first_pages_df.withColumn(
        "total_before", F.zeroifnull(F.sum(F.size("items")).over(window))
    )
    return _explode_items(
        totals_df.filter(F.col("total_before") < min_items), watch_url
    )


def get_latest_attempts(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Return the keys and `columns` of the latest fetch attempt for each page."""
    attempts_df = parsed_df.select(*LISTING_KEY, "page_no", "page_id", *columns)
    return last_per_key(attempts_df, [*LISTING_KEY, "page_no"], ["page_id"])


def get_non_empty_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the latest fetch attempt for each page, if that attempt has items."""
    return get_latest_attempts(parsed_df, "items").filter(F.size("items") > 0)


def check_listing_completeness(parsed_df: DataFrame, min_items: int) -> DataFrame:
    """Return one row per listing, with a `complete` flag for its first `min_items` items.

    A listing is complete if its contiguous readable pages, starting at page 0, contain at least
    `min_items` items or include the final page.
    """
    is_readable = F.col("items").isNotNull() & (F.col("page_no") >= 0)
    pages_df = get_latest_attempts(parsed_df, "items", "continues").select(
        *LISTING_KEY,
        "page_no",
        "continues",
        F.when(is_readable, F.size("items")).alias("kept"),
    )
    totals_df = with_running_total(
        pages_df, LISTING_KEY, ["page_no"], F.col("kept").isNotNull().cast("int")
    )
    is_contiguous = F.col("kept").isNotNull() & (
        F.col("total_before") == F.col("page_no")
    )
    has_min_items = (
        F.zeroifnull(F.sum(F.when(is_contiguous, F.col("kept")))) >= min_items
    )
    has_last_page = F.bool_or(is_contiguous & ~F.col("continues"))
    return totals_df.groupBy(*LISTING_KEY).agg(
        (has_min_items | has_last_page).alias("complete")
    )


def _explode_items(pages_df: DataFrame, watch_url: str) -> DataFrame:
    return pages_df.select("*", F.posexplode("items").alias("slot", "item")).select(
        *LISTING_KEY,
        (F.col("total_before") + F.col("slot")).cast("int").alias("position"),
        "page_no",
        "item.video_id",
        "item.title",
        F.concat(F.lit(watch_url), "item.video_id").alias("url"),
    )
