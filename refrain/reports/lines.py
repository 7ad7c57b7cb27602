"""Reports on raw lines: text cleaning metrics, links, hashtags and feed outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.markup import (
    extract_hashtags,
    extract_link_host,
    links,
    may_have_link,
)
from refrain.functions.text import CLEANING_PASSES, clean_text
from refrain.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
    utc_day,
)
from refrain.operators.centrality import rank_tags
from refrain.operators.components import connected_components, node_id
from refrain.operators.events import with_clean_text, with_markup
from refrain.operators.groups import aggregate_cases, with_group_totals
from refrain.operators.rows import with_expensive_column
from refrain.storage import materialize


def summarize_cleaning_passes(lines: DataFrame) -> DataFrame:
    """Count changed lines, emptied lines and removed characters per day and cleaning pass."""
    staged = lines.filter("value IS NOT NULL").select(
        utc_day("received_at").alias("received_day"),
        F.col("value").alias("text"),
        F.length("value").alias("length_0"),
    )
    metric_exprs = []
    for pass_no, cleaning_pass in enumerate(CLEANING_PASSES, start=1):
        text = cleaning_pass(F.col("text"))
        staged = staged.withColumn("text", text).withColumn(
            f"length_{pass_no}", F.length("text")
        )
        # Passes only remove characters, so comparing lengths is enough to detect a change.
        before = f"length_{pass_no - 1}"
        after = f"length_{pass_no}"
        metric_exprs.append(f"""{pass_no} AS pass_no,
                count(*) AS line_count,
                count_if({after} < {before}) AS changed_lines,
                count_if({after} = 0 AND {before} > 0) AS emptied_lines,
                sum({before} - {after}) AS removed_chars""")
    return aggregate_cases(staged, ["received_day"], metric_exprs)


def find_raw_variants(lines: DataFrame) -> DataFrame:
    """Return messages whose cleaned text comes from multiple raw variants, each with its most common variant."""
    distinct_lines = (
        lines.filter("value IS NOT NULL")
        .select("line_id", "feed_id", "value")
        .distinct()
    )
    # Grouping sets produce one row per variant and one per feed, so both can be counted without collect_set.
    line_counts = (
        with_clean_text(distinct_lines)
        .groupingSets(
            [["tweet_hash", "value"], ["tweet_hash", "feed_id"]],
            "tweet_hash",
            "value",
            "feed_id",
        )
        .agg(F.count("*").alias("lines"))
    )
    messages = line_counts.groupBy("tweet_hash").agg(
        F.expr("sum(lines) FILTER (WHERE value IS NOT NULL) AS line_count"),
        F.expr("count(value) AS variant_count"),
        F.expr("count(feed_id) AS feed_count"),
        F.expr(
            "min(struct(-lines AS rank, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    return messages.filter("variant_count > 1").select(
        "tweet_hash",
        clean_text(F.col("top.value")).alias("tweet"),
        "line_count",
        "variant_count",
        "feed_count",
        F.col("top.value").alias("top_variant"),
        (-F.col("top.rank")).alias("top_variant_lines"),
    )


def find_feed_outages(lines: DataFrame, min_seconds: int = 5 * MINUTE) -> DataFrame:
    """Find gaps longer than ``min_seconds`` in which a feed sent no data, including ongoing outages.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last timestamps are sorted.
    """
    buckets = lines.groupBy(
        "feed_id", period_index("received_at", min_seconds).alias("period")
    ).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("silent_from"),
    )
    with_resume_time = buckets.withColumn(
        "resumed_at",
        F.lead("first_at").over(Window.partitionBy("feed_id").orderBy("period")),
    )
    gaps = with_resume_time.withColumn(
        "silent_until",
        F.coalesce("resumed_at", lines.select(F.max("received_at")).scalar()),
    )
    return gaps.select(
        "feed_id",
        "silent_from",
        "silent_until",
        micros_between("silent_from", "silent_until").alias("silence_us"),
        F.isnull("resumed_at").alias("ongoing"),
    ).filter(F.col("silence_us") > min_seconds * MICROS_PER_SECOND)


def summarize_link_hosts(lines: DataFrame) -> DataFrame:
    """Count distinct lines, reposts, messages and links per day and link host."""
    hosts = with_expensive_column(
        _explode_links(lines), "host", extract_link_host(F.col("link"))
    ).filter("host != ''")
    return hosts.groupBy(utc_day("received_at").alias("received_day"), "host").agg(
        F.count_distinct("line_id").alias("line_count"),
        F.count_distinct(F.when(F.col("is_repost"), F.col("line_id"))).alias(
            "repost_count"
        ),
        F.count_distinct("tweet_hash").alias("message_count"),
        F.count_distinct("link").alias("link_count"),
    )


def find_link_campaigns(lines: DataFrame) -> DataFrame:
    """Assign each message with a link to a campaign: its connected component in the message-link graph."""
    message_links = _explode_links(lines).filter("tweet != ''")
    edges = materialize(
        message_links.select(
            "tweet_hash", node_id("link", "link").alias("b")
        ).distinct()
    )
    edges = edges.withColumn("a", node_id("message", "tweet_hash"))
    nodes = edges.selectExpr(
        "stack(2, a, tweet_hash, b, NULL) AS (node, tweet_hash)"
    ).distinct()
    with_component_stats = with_group_totals(
        materialize(nodes.join(connected_components(edges), "node")),
        "component",
        spread_by="node",
        campaign=(F.min, "tweet_hash"),
        message_count=(F.sum, F.isnotnull("tweet_hash").cast("int")),
        link_count=(F.sum, F.isnull("tweet_hash").cast("int")),
    )
    return with_component_stats.filter("tweet_hash IS NOT NULL").select(
        "tweet_hash", "campaign", "message_count", "link_count"
    )


def compute_hashtag_pagerank(lines: DataFrame) -> DataFrame:
    """Compute PageRank over the hashtag co-occurrence graph, counting each distinct message once."""
    multi_tag_candidates = lines.filter(
        "octet_length(value) - octet_length(replace(value, '#')) > 1"
    )
    tagged = with_expensive_column(
        multi_tag_candidates, "tags", extract_hashtags(F.col("value"))
    )
    tag_sets = with_clean_text(tagged).selectExpr("tweet_hash AS message", "tags")
    return rank_tags(tag_sets).withColumnRenamed("tag", "hashtag")


def _explode_links(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per distinct ``link``."""
    raw_text = F.col("value")
    return with_markup(lines.filter(may_have_link(raw_text))).withColumn(
        "link", F.explode(links(raw_text))
    )
