"""Registry of the jobs that the CLI can run, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from enrichlake.features import drift, examples, field, history
from enrichlake.models import medals, physique, prices, ratings, strength
from enrichlake.plans import bio_changes, incremental, medallion, snapshots, transfers
from enrichlake.plans import enrichment as batch_enrichment
from enrichlake.quality import (
    contests,
    deliveries,
    layers,
    measures,
    message_schemas,
    topics,
)
from enrichlake.reports import averages, countries, rivals, spread, teams
from enrichlake.streaming import (
    backlog,
    bootstrap,
    dead_letters,
    decoding,
    deduplication,
    enrichment,
    frequent_keys,
    lake,
    odds,
    registrations,
    standings,
    upserts,
    windows,
)

Job = Callable[[SparkSession, str], DataFrame]
"""A function taking the session and a data directory with one ``<name>.parquet`` per table."""

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        medallion.landing_to_bronze,
        medallion.bronze_to_silver,
        medallion.silver_to_gold,
        medallion.medallion_run,
        incremental.silver_merge_delivery,
        incremental.gold_after_delivery,
        incremental.gold_after_bio_changes,
        bio_changes.bio_history,
        bio_changes.results_with_bio_as_of,
        batch_enrichment.publish_results,
        batch_enrichment.decode_messages_losslessly,
        batch_enrichment.valid_athlete_bio,
        batch_enrichment.join_results_bio,
        batch_enrichment.avg_stats_running,
        snapshots.latest_snapshot,
        snapshots.snapshot_compaction,
        transfers.scan_range_bounds,
        transfers.database_extract,
        transfers.database_append_stats,
        enrichment.enrichment_stream,
        enrichment.enrichment_lossless,
        bootstrap.enrichment_bootstrap,
        backlog.enrichment_rate_limit,
        enrichment.publish_and_enrich,
        enrichment.snapshot_history,
        enrichment.stream_enriched_results,
        decoding.parse_result_messages,
        decoding.read_back_stats,
        dead_letters.message_dead_letters,
        dead_letters.dead_letter_replay,
        upserts.stream_changed_groups_upsert,
        upserts.current_stats_upsert,
        upserts.bio_apply_changes,
        deduplication.stream_avg_stats_once,
        lake.stream_topic_to_gold,
        windows.stream_daily_avg_stats,
        windows.stream_sliding_medal_rate,
        windows.stream_contest_bursts,
        standings.stream_medal_table,
        standings.stream_athlete_form,
        registrations.stream_await_bio,
        frequent_keys.stream_frequent_keys,
        odds.stream_medal_odds,
        odds.stream_model_refresh,
        deliveries.landing_quarantine,
        deliveries.landing_column_profile,
        layers.layer_row_counts,
        layers.duplicate_results,
        layers.bio_key_conflicts,
        layers.enrichment_coverage,
        layers.stream_batch_parity,
        topics.topic_offset_gaps,
        topics.topic_table_reconciliation,
        topics.message_delay_profile,
        topics.snapshot_completeness,
        message_schemas.message_schema_drift,
        contests.contest_integrity,
        contests.result_corrections,
        measures.bio_measure_repair,
        examples.medal_feature_table,
        history.prior_avg_features,
        history.prior_form_features,
        field.field_relative_features,
        drift.feature_drift,
        averages.avg_stats_cube,
        averages.avg_stats_per_athlete,
        averages.physique_trend,
        spread.approx_physique_quantiles,
        spread.physique_outliers,
        countries.medal_table,
        countries.approx_athlete_counts,
        rivals.head_to_head,
        teams.teammate_groups,
        medals.medal_model_per_sport,
        medals.medal_odds_ratios,
        medals.medal_model_backtest,
        medals.medal_model_tuning,
        prices.contest_win_odds,
        ratings.athlete_ratings,
        strength.country_strength,
        physique.weight_from_height_model,
        physique.physique_clusters,
    )
}
