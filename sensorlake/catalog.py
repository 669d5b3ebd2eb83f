"""Every job by name, for the command line."""

from __future__ import annotations

from .plans import delivery, erasure, follow, index, ingest, motion, profiles, recognition, replay, six_axis, topics, weather
from .streaming import jobs as streaming, silences

_MODULES = (motion, weather, ingest, topics, index, profiles, delivery, recognition, follow, replay,
            six_axis, erasure, streaming, silences)

NAMES = [
    "ingest_motion", "capped_ingest_motion", "motion_to_jsonl", "motion_line_rejects", "motion_ingest_audit",
    "motion_clock_regressions",
    "ingest_weather", "weather_daily_table", "weather_header_map", "weather_ingest_audit", "weather_null_counts",
    "motion_raw", "activity_counts", "signal_stats", "approx_unique_users", "closed_windows",
    "weather_stamped", "province_stats", "province_name_variants", "archive_documents", "relay_topics",
    "resume_motion_raw", "resume_activity_counts", "resume_signal_stats", "resume_province_stats",
    "consumer_lag", "read_latest_stats", "compact_stat_writes", "stale_writes", "index_drift",
    "backfill_signal_stats",
    "malformed_messages", "message_key_drift", "duplicate_payloads", "late_messages", "topic_minute_counts",
    "catch_up_signal_stats", "motion_session_summary", "weather_station_profile", "monthly_province_climate",
    "split_message_keys", "reconcile_motion_topic",
    "six_axis_readings", "forget_subject", "activity_recognition", "motion_overview", "archive_key_types", "follow_motion_files", "replay",
    "stream_ingest_motion", "stream_ingest_weather", "stream_relay_topics", "stream_motion_raw",
    "stream_activity_counts", "stream_signal_stats", "stream_corrected_stats", "stream_weather_stamped", "stream_province_stats",
    "stream_station_latest", "stream_silent_devices", "stream_archive_documents", "run_all_streams",
]


def job(name: str):
    """The job function ``(spark, tables_dir) -> DataFrame`` called ``name``."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and name in NAMES:
            return fn
    raise KeyError(f"unknown job {name!r}; known: {', '.join(NAMES)}")
