"""End-to-end jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write take an ``out_dir`` for their tables and checkpoints, and resume when rerun with the same one.
Without it they use a temporary directory under ``spark.checkpoint.dir``. If a job's result can be expressed in
SQL, a reference query ``<job>.sql`` is stored next to its code, and the tests compare the two.
"""

import inspect

from refrain.plans.analysis.messages import (
    approx_store_membership,
    hash_alias_groups,
    hash_consistency,
    hashtag_rank,
    link_campaigns,
    link_hosts,
    message_lifetimes,
    top_repeated_messages,
)
from refrain.plans.analysis.models import (
    message_themes,
    repeat_prediction,
    volume_forecast,
)
from refrain.plans.analysis.volume import (
    approx_distinct_messages,
    volume_case_correlation,
    volume_rollup,
    volume_with_counters,
)
from refrain.plans.enrichment.counters import (
    cast_counters,
    conform_record,
    flatten_snapshot,
    snapshot_counters,
    snapshot_first_row,
    snapshot_source,
)
from refrain.plans.enrichment.joins import (
    counter_staleness,
    custom_service_map,
    enrich_as_of,
    enrich_latest,
)
from refrain.plans.ingest.cleaning import (
    clean_text,
    cleaning_effects,
    content_hash,
    extract_markup,
    raw_variants,
    strip_hash_sign,
    strip_newlines,
    strip_quotes,
    strip_retweet_marker,
    strip_urls,
    trim_whitespace,
)
from refrain.plans.ingest.collecting import (
    collect_job,
    feed_outages,
    topic_exactly_once,
)
from refrain.plans.ingest.events import (
    assign_event_time,
    custom_map,
    epoch_millis,
    event_envelope,
    format_event_time,
    ingest_time,
    json_decode,
    json_encode,
    parse_event_time,
)
from refrain.plans.live.messages import (
    burst_alerts,
    first_seen_messages,
    message_sessions,
    repost_origins,
    running_message_totals,
    sliding_repeat_counts,
    suppress_repeats,
)
from refrain.plans.live.trends import (
    approx_heavy_hitters,
    trending_hashtags,
    watch_term_counts,
)
from refrain.plans.store.aggregating import (
    aggregate_job,
    backfill_documents,
    configured_jobs,
    end_to_end,
    rebuild_store,
    window_history_upsert,
)
from refrain.plans.store.tables import (
    append_sink,
    declare_table,
    result_scan,
    store_change_feed,
    upsert_composite_key,
    upsert_sink,
    view_insert,
)
from refrain.plans.store.upkeep import (
    document_versions,
    expire_documents,
    fill_missing_counters,
    reconcile_store,
    rekey_store,
    top_stored_messages,
    validate_store,
)
from refrain.plans.topic.monitoring import (
    approx_delay_quantiles,
    consumer_lag,
    partition_health,
    retry_limit_sweep,
    topic_schema_drift,
    trace_records,
)
from refrain.plans.topic.streams import (
    archive_topic,
    dedupe_redeliveries,
    resume_from_offsets,
    salvage_records,
    sink_translate,
    source_translate,
    topic_sink,
    topic_source,
)
from refrain.plans.windows.archived import (
    collect_texts,
    custom_aggregate,
    first_event_time,
    key_by_content,
    merge_partials,
    tumbling_window,
    watermark_delay_sweep,
)
from refrain.plans.windows.streamed import (
    checkpoint_resume,
    idle_partition,
    late_data_drop,
    repair_late_windows,
    watermark_closed_windows,
)

__all__ = sorted(name for name, value in globals().items() if inspect.isfunction(value))
