"""Every job with a SQL statement of its result equals that SQL run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from fanline.jobs import catalog, ingest, landed, messages, schemas, streams, traffic, upkeep
from fanline.jobs import reference_sql as Q

TABLES = ["messages", "tick_schedules", "destinations", "landed_rows", "commit_log", "insert_errors", "events", "dedup_ledger"]

CASES = {
    "destination_row_counts": (ingest.destination_row_counts, Q.DESTINATION_ROW_COUNTS),
    "events_fanout_counts": (ingest.events_fanout_counts, Q.EVENTS_FANOUT_COUNTS),
    "events_tagged_fanout_rows": (ingest.events_tagged_fanout_rows, Q.EVENTS_FANOUT_ROWS),
    "write_consolidated": (ingest.write_consolidated, Q.CONSOLIDATED_TABLE_ROWS),
    "write_routed": (ingest.write_routed, Q.ROUTED_TABLE_ROWS),
    "strip_routing": (ingest.strip_routing, Q.CONSOLIDATED_TABLE_ROWS),
    "create_if_needed": (ingest.create_if_needed, Q.CREATED_TABLES),
    "append_once": (ingest.append_once, Q.CONSOLIDATED_TABLE_ROWS_TWICE),
    "append_to_existing_tables": (ingest.append_to_existing_tables, Q.EXISTING_PLUS_APPENDED),
    "write_routed_many_destinations": (ingest.write_routed_many_destinations, Q.MANY_DESTINATION_COUNTS),
    "build_wide_row": (messages.build_wide_row, Q.WIDE_ROWS_EVERY_DELIVERY),
    "build_narrow_row": (messages.build_narrow_row, Q.NARROW_ROWS_EVERY_DELIVERY),
    "conform_to_schema": (messages.conform_to_schema, Q.CONFORMED_MESSAGES),
    "split_rejected": (messages.split_rejected, Q.SPLIT_BY_TARGET),
    "quarantine_bad_messages": (messages.quarantine_bad_messages, Q.QUARANTINED_MESSAGES),
    "decode_payload": (messages.decode_payload, Q.DECODED_PAYLOADS),
    "unknown_field_report": (messages.unknown_field_report, Q.UNKNOWN_FIELDS),
    "normalize_attributes": (messages.normalize_attributes, Q.NORMALIZED_ATTRIBUTES),
    "assign_route_key": (messages.assign_route_key, Q.ROUTE_KEYS),
    "fan_out_shared_key": (messages.fan_out_shared_key, Q.SHARED_KEY_TWO_OUTPUTS),
    "fan_out_independent_keys": (messages.fan_out_independent_keys, Q.INDEPENDENT_KEYS),
    "destination_by_key": (messages.destination_by_key, Q.DESTINATIONS_BY_KEY),
    "destination_namespaced": (messages.destination_namespaced, Q.NAMESPACED_DESTINATIONS),
    "resolve_fixed_table": (messages.resolve_fixed_table, Q.FIXED_TABLE),
    "resolve_templated_table": (messages.resolve_templated_table, Q.TEMPLATED_TABLE),
    "route_by_device": (messages.route_by_device, Q.DEVICE_ROUTES),
    "route_by_attribute": (messages.route_by_attribute, Q.EVENT_TYPE_ROUTES),
    "key_agreement_rate": (messages.key_agreement_rate, Q.KEY_AGREEMENT),
    "route_key_uniformity": (messages.route_key_uniformity, Q.KEY_UNIFORMITY),
    "destination_skew_report": (messages.destination_skew_report, Q.SKEW_BY_ROUTING),
    "payload_size_by_destination": (messages.payload_size_by_destination, Q.PAYLOAD_SIZE_BY_DESTINATION),
    "commit_reconcile": (landed.commit_reconcile, Q.COMMIT_RECONCILIATION),
    "writer_history": (landed.writer_history, Q.WRITER_HISTORY),
    "resume_point": (landed.resume_point, Q.RESUME_POINTS),
    "duplicate_landed_rows": (landed.duplicate_landed_rows, Q.DUPLICATE_LANDED_ROWS),
    "routed_tables_disjoint_check": (landed.routed_tables_disjoint_check, Q.KEYED_TABLE_OVERLAPS),
    "wide_narrow_consistency": (landed.wide_narrow_consistency, Q.WIDE_NARROW_MISMATCHES),
    "destination_inventory": (landed.destination_inventory, Q.DESTINATION_INVENTORY),
    "orphan_commit_cleanup": (landed.orphan_commit_cleanup, Q.ROWS_OF_FINISHED_COMMITS),
    "compact_destination_commits": (landed.compact_destination_commits, Q.COMPACTED_TABLES),
    "landed_upsert_by_id": (landed.landed_upsert_by_id, Q.UPSERTED_TABLES),
    "incremental_append_new_ids": (landed.incremental_append_new_ids, Q.NEW_IDS_APPENDED),
    "error_reason_summary": (landed.error_reason_summary, Q.ERROR_REASON_SUMMARY),
    "error_counts_by_destination_hour": (landed.error_counts_by_destination_hour, Q.ERRORS_BY_DESTINATION_HOUR),
    "retry_exhausted": (landed.retry_exhausted, Q.RETRIES_EXHAUSTED),
    "write_with_retry": (landed.write_with_retry, Q.WRITE_OUTCOMES),
    "tagged_fanout_ingest": (streams.tagged_fanout_ingest, Q.SHARED_KEY_FANOUT_ROWS),
    "branched_fanout_ingest": (streams.branched_fanout_ingest, Q.BRANCHED_FANOUT_ROWS),
    "message_backfill_available_now": (streams.message_backfill_available_now, Q.SHARED_KEY_FANOUT_ROWS),
    "timed_flush": (streams.timed_flush, Q.SHARED_KEY_FANOUT_ROWS_NO_TABLE),
    "read_messages": (streams.read_messages, "SELECT * FROM messages"),
    "events_as_messages": (streams.events_as_messages, Q.EVENTS_AS_MESSAGES),
    "tick_source": (streams.tick_source, Q.TICKS_OF_RUNNABLE_SCHEDULES),
    "flush_window_counts": (traffic.flush_window_counts, Q.FLUSH_WINDOW_COUNTS),
    "messages_per_minute": (traffic.messages_per_minute, Q.MESSAGES_PER_MINUTE),
    "top_devices_by_messages": (traffic.top_devices_by_messages, Q.TOP_DEVICES),
    "heavy_hitter_devices": (traffic.heavy_hitter_devices, Q.HEAVY_HITTERS),
    "dedupe_redeliveries": (traffic.dedupe_redeliveries, Q.REDELIVERIES_COLLAPSED),
    "dedupe_publisher_retries": (traffic.dedupe_publisher_retries, Q.PUBLISHER_RETRIES),
    "device_latest_row": (traffic.device_latest_row, Q.DEVICE_LATEST_ROWS),
    "reject_rate_by_device": (traffic.reject_rate_by_device, Q.REJECT_RATE_BY_DEVICE),
    "destination_catalog_validate": (catalog.destination_catalog_validate, Q.CATALOG_VALIDATION),
    "provision_tables": (catalog.provision_tables, Q.PROVISION_PLAN),
    "apply_destination_schema": (catalog.apply_destination_schema, Q.CATALOG_FITTED_ROWS),
    "tick_day_backfill": (streams.tick_day_backfill, Q.TICK_FANOUT_ROWS),
    "declared_schema_ingest": (schemas.declared_schema_ingest, Q.ROWS_WITH_OWN_FIELDS),
    "ingest_across_schema_change": (schemas.ingest_across_schema_change, Q.ROWS_ACROSS_SCHEMA_CHANGE),
    "backfill_declared_columns": (schemas.backfill_declared_columns, Q.STORED_ROWS_WITH_POSITIONS),
    "replay_rejects_after_schema_change": (schemas.replay_rejects_after_schema_change, Q.REPLAYED_ROWS),
    "isolate_refused_rows": (messages.isolate_refused_rows, Q.ROWS_BY_ACCEPTANCE),
    "table_versions_after_restart": (schemas.table_versions_after_restart, Q.CONSOLIDATED_TABLE_VERSIONS),
    "destination_freshness": (landed.destination_freshness, Q.DESTINATION_FRESHNESS),
    "rejects_by_destination_window": (traffic.rejects_by_destination_window, Q.REJECTS_BY_DESTINATION_WINDOW),
    "writer_shard_autotune": (traffic.writer_shard_autotune, Q.WRITER_SHARDS),
    "throughput_anomaly": (traffic.throughput_anomaly, Q.MINUTE_ANOMALIES),
    "load_forecast": (traffic.load_forecast, Q.NEXT_HOUR_FORECAST),
    "commit_size_profile": (landed.commit_size_profile, Q.COMMIT_SIZE_PROFILE),
    "message_delivery_audit": (landed.message_delivery_audit, Q.MESSAGE_ENDS),
    "write_error_onset": (landed.write_error_onset, Q.ERROR_ONSETS),
    "redrive_given_up_rows": (upkeep.redrive_given_up_rows, Q.REDRIVEN_ROWS),
    "reshard_keyed_tables": (upkeep.reshard_keyed_tables, Q.RESHARDED_ROWS),
    "regional_catalog_ingest": (upkeep.regional_catalog_ingest, Q.ROWS_BY_REGION),
    "tracker_trips": (traffic.tracker_trips, Q.TRIPS),
    "watermark_delay_impact": (traffic.watermark_delay_impact, Q.WATERMARK_DROPS),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck():
    cons = {}

    def connect(folder):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]
    return connect


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_equals_sql(spark, duck, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = _rows(job(spark, data_dir).collect())
    expected = _rows(duck(data_dir).execute(sql).fetchall())
    assert got == expected
