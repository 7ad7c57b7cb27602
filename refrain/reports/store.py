"""Reports on the document store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.lists import first_non_null, size_or_zero
from refrain.functions.times import parse_timestamp
from refrain.operators.windows import TWENTY_SECONDS, TumblingWindows
from refrain.schemas import COUNTERS


def find_rule_violations(documents: DataFrame) -> DataFrame:
    """Return one row per document and violated validation rule."""
    rules = {
        "no_content": size_or_zero("content") == 0,
        "null_text": F.exists("content", F.isnull),
        "mixed_content": F.array_min("content") != F.array_max("content"),
        "bad_timestamp": parse_timestamp("timestamp").isNull(),
        "null_counter": F.expr(" OR ".join(f"{name} IS NULL" for name in COUNTERS)),
        "negative_counter": F.least(*COUNTERS) < 0,
        # Cast to decimal because the sum of three bigints can overflow.
        "unbalanced": F.expr(
            "total_cases_count != CAST(total_deaths_count AS decimal(20)) + total_recovered_count + active_cases_count"
        ),
    }
    violations = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return documents.select("hash", F.explode(violations).alias("broken_rule")).filter(
        "broken_rule IS NOT NULL"
    )


def compare_with_topic(
    documents: DataFrame, events: DataFrame, windows: TumblingWindows = TWENTY_SECONDS
) -> DataFrame:
    """Reconcile each hash's stored document with its latest event window, including hashes found on only one side."""
    topic_summary = (
        windows.count(events)
        .groupBy(F.col("tweet_hash").alias("hash"))
        .agg(
            F.max("window_start").alias("topic_window"),
            F.max_by("copies", "window_start").alias("topic_copies"),
        )
    )
    store_summary = documents.select(
        "hash",
        windows.start(parse_timestamp("timestamp")).alias("stored_window"),
        size_or_zero("content").alias("stored_copies"),
    )
    status = """CASE WHEN stored_copies IS NULL THEN 'missing'
                     WHEN topic_copies IS NULL THEN 'orphan'
                     WHEN stored_window IS NULL THEN 'unreadable'
                     WHEN stored_window < topic_window THEN 'behind'
                     WHEN stored_window > topic_window THEN 'ahead'
                     WHEN stored_copies != topic_copies THEN 'miscounted'
                     ELSE 'match' END AS status"""
    return topic_summary.join(store_summary, "hash", "full").selectExpr(
        "hash", status, "topic_window", "stored_window", "topic_copies", "stored_copies"
    )


def rank_documents_by_copies(documents: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` documents by copy count.

    Each task keeps only its local top N, and row numbers are assigned after the limit.
    """
    sort_order = [F.desc("copies"), "hash"]
    with_copy_count = documents.select(
        "hash",
        first_non_null("content").alias("tweet"),
        size_or_zero("content").alias("copies"),
        "timestamp",
        "total_cases_count",
        "new_cases_count",
    )
    top_documents = (
        with_copy_count.filter("copies > 0").orderBy(*sort_order).limit(top_n)
    )
    return top_documents.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )
