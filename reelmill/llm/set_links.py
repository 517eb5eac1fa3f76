"""Set similarity verification within buckets, without enumerating all pairs.

Each member is first compared with its bucket's most central member, which resolves large clusters
of near duplicates in linear time. If a bucket still contains multiple groups, a prefix filter (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) finds every remaining edge
between them. Sets that an all-pairs comparison per bucket would group are therefore always grouped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.llm.staging import Materializer
from reelmill.operators.graph import connected_components
from reelmill.operators.rows import join_skewed


def link_within_buckets(
    sets: DataFrame, threshold_pct: int, store: Materializer
) -> DataFrame:
    """Find connected components of sets with exact Jaccard similarity of at least `threshold_pct`.

    Args:
        sets: Materialized rows with a unique `text_id`, the distinct `items`, their count as
            `size`, the set's shared `buckets`, and the total size of those buckets as `company`.
        threshold_pct: Minimum Jaccard similarity, as a percentage.
        store: Materializes intermediate results.

    Returns:
        Each `text_id` and its `group`, the lowest id in its component. That id has no row itself.
    """
    members = sets.select("text_id", "company", F.explode("buckets").alias("bucket"))
    representative = F.max_by("text_id", F.struct("company", "text_id")).alias("parent")
    with_representative = join_skewed(
        members, members.groupBy("bucket").agg(representative), ["bucket"], "inner"
    )
    pairs = with_representative.select(F.col("text_id").alias("node"), "parent").filter(
        "node != parent"
    )
    components = connected_components(store(_verify_pairs(pairs, sets, threshold_pct)))

    unresolved = store(
        _find_unresolved_sets(members, components.toDF("text_id", "group"))
    )
    if not unresolved.isEmpty():
        prefixes = store(
            _build_prefix_postings(sets.join(unresolved, "text_id"), threshold_pct)
        )
        postings = store(_postings(prefixes, threshold_pct))
        cross_group_edges = store(
            _verify_pairs(
                _find_cross_group_pairs(postings, threshold_pct), sets, threshold_pct
            )
        )
        if not cross_group_edges.isEmpty():
            components = connected_components(components.union(cross_group_edges))
    return components.toDF("text_id", "group")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the distinct (node, parent) pairs whose full sets meet the Jaccard threshold."""
    full_sets = sets.select("text_id", "size", "items")
    paired_sets = (
        pairs.distinct()
        .join(full_sets.toDF("node", "size", "items"), "node")
        .join(full_sets.toDF("parent", "other_size", "other_items"), "parent")
    )
    overlap = F.size(F.array_intersect("items", "other_items")).cast("long")
    is_similar = _meets_jaccard_threshold(
        overlap, F.col("size"), F.col("other_size"), threshold_pct
    )
    return paired_sets.filter(is_similar).select("node", "parent")


def _find_unresolved_sets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return `text_id` and `group` for sets in buckets where a pair could still merge two groups."""
    grouped = members.join(groups, "text_id", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "text_id"))
    is_unresolved = (F.min("group") != F.max("group")) & (F.count("*") > 2)
    buckets = (
        grouped.groupBy("bucket")
        .agg(is_unresolved.alias("open"))
        .filter("open")
        .select("bucket")
    )
    return (
        join_skewed(grouped, buckets, ["bucket"], "left_semi")
        .select("text_id", "group")
        .distinct()
    )


def _build_prefix_postings(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return one row per set and `item` that could be its first item shared with a similar set.

    Items that occur in multiple groups are ordered by ascending frequency, and `left` counts those
    remaining, including the current one. The overlap of two sets is bounded by the smaller `left`
    at their first shared item.
    """
    items = sets.select("text_id", "group", "size", F.explode("items").alias("item"))
    is_cross_group = F.min("group") != F.max("group")
    item_stats = items.groupBy("item").agg(
        F.count("*").alias("uses"), is_cross_group.alias("crosses")
    )
    shared_items = join_skewed(items, item_stats.filter("crosses"), ["item"], "inner")
    frequency_window = Window.partitionBy("text_id").orderBy(
        F.desc("uses"), F.desc("item")
    )
    remaining = F.row_number().over(frequency_window).cast("long").alias("left")
    ranked = shared_items.select("item", "text_id", "group", "size", remaining)
    return ranked.filter(100 * F.col("left") >= threshold_pct * F.col("size"))


def _postings(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Prune postings that cannot match and flag those `outside` their item's largest group."""
    group_stats = prefixes.groupBy("item", "group").agg(
        F.count("*").alias("sets"), F.min("size").alias("size")
    )
    item_stats = group_stats.groupBy("item").agg(
        F.max_by("group", F.struct("sets", "group")).alias("largest"),
        F.min("size").alias("least_size"),
    )
    return (
        join_skewed(prefixes, item_stats, ["item"], "inner")
        .filter(
            _meets_jaccard_threshold(
                F.col("left"), F.col("size"), F.col("least_size"), threshold_pct
            )
        )
        .select(
            "item",
            "text_id",
            "group",
            "size",
            "left",
            F.expr("group != largest as outside"),
        )
    )


def _find_cross_group_pairs(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Return cross-group candidate pairs whose overlap bound meets the threshold at a shared item.

    Only sets outside an item's largest group probe for matches, so that group is never self-joined.
    Materialized postings let adaptive query execution split partitions skewed by a frequent item.
    """
    other_postings = postings.toDF(
        "item", *(f"other_{name}" for name in postings.columns[1:])
    )
    is_canonical_order = ~F.col("other_outside") | (
        F.col("group") < F.col("other_group")
    )
    can_match = _meets_jaccard_threshold(
        F.least("left", "other_left"), F.col("size"), F.col("other_size"), threshold_pct
    )
    candidates = (
        postings.filter("outside")
        .join(other_postings, "item")
        .filter(is_canonical_order & can_match)
    )
    return candidates.select(
        F.col("text_id").alias("node"), F.col("other_text_id").alias("parent")
    )
