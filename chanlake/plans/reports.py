"""Report jobs over the raw table.

Each is one lazy plan that parses raw once and writes no table; only the quality
jobs build and store the dimension and fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators import dimension, drift, fact, quality, reports, sketches, staging
from chanlake.plans.transform import FACT_TABLE, _raw, _stg, full_fact, new_warehouse, refresh_dim
from chanlake.sources.tables import read_table


def _fact(spark, tables_dir):
    """The latest version of each message: the fact's rows, without channel names."""
    return fact.latest_per_key(_stg(spark, tables_dir))


def daily_channel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_channel_activity(_fact(spark, tables_dir))


def hourly_posting_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_posting_profile(_fact(spark, tables_dir))


def media_mix_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.media_mix_by_channel(_fact(spark, tables_dir))


def download_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.download_failure_rates(_fact(spark, tables_dir))


def channel_weekly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_weekly_growth(_fact(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrivals(_stg(spark, tables_dir))


def top_channels_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_channels_by_volume(dimension.build_dim(_stg(spark, tables_dir)))


def message_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.message_length_stats(_fact(spark, tables_dir))


def channel_posting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_posting_gaps(_fact(spark, tables_dir))


def message_edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.message_edit_history(_stg(spark, tables_dir))


def load_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load run: files, rows, staged rows, channels and event-time range."""
    from chanlake.functions import casts

    parsed = staging.parsed_raw(_raw(spark, tables_dir))
    staged = F.col("message_data").isNotNull() & F.col("p.id").isNotNull()
    chan = F.when(staged, casts.to_bigint(staging.channel_text(F.col("peer")), "peer_id"))
    ts = F.when(staged, casts.to_timestamp(F.col("p.date"), "date"))
    return (parsed.groupBy("loaded_at")
            .agg(F.count_distinct("file_path").alias("files"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(staged).alias("staged_rows"),
                 F.count_distinct(chan).alias("channels"),
                 F.min(ts).alias("min_message_at"), F.max(ts).alias("max_message_at")))


def approx_channel_message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_per_channel(_stg(spark, tables_dir))


def approx_distinct_messages_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_messages_by_day(_stg(spark, tables_dir))


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_length_quantiles(_fact(spark, tables_dir))


def approx_top_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    from chanlake import session

    session.prepare(spark)
    export = read_table(spark, tables_dir, "message_export")
    return sketches.heavy_hitters(export, "entity_id")


def sample_messages_for_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = _stg(spark, tables_dir)
    chosen = sketches.review_sample(fact.latest_per_key(stg))
    return fact.join_dim(chosen, dimension.build_dim(stg))


# ---------------------------------------------------------------- quality
def _relations(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    stg = staging.stage_messages(raw)
    wh = new_warehouse(spark)
    dim = refresh_dim(wh, stg)
    fct = wh.write(FACT_TABLE, full_fact(stg, dim))
    return wh, {"raw_messages": raw, "stg_messages": stg, "dim_channels": dim,
                "fct_messages": fct}


def run_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every enabled declared test, store the report as a table, and fail
    when an enabled 'error' rule fails."""
    wh, rel = _relations(spark, tables_dir)
    rules = read_table(spark, tables_dir, "quality_rules")
    return quality.raise_on_errors(wh.write("quality_report", quality.quality_report(rel, rules)))


def unique_test_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rel = _relations(spark, tables_dir)
    return quality.unique_failures(rel, read_table(spark, tables_dir, "quality_rules"))


def null_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_value_report(_stg(spark, tables_dir))





def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and types of the raw payloads, with the load runs in which they occur."""
    return drift.schema_drift(_raw(spark, tables_dir))


def message_text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-message text features over the fact."""
    from chanlake.operators import text

    return text.text_features(_fact(spark, tables_dir))


def price_product_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly product mentions and advertised prices over the fact."""
    from chanlake.operators import text

    return text.price_product_insights(_fact(spark, tables_dir))
