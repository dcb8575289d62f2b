"""Tests that every job expressible in SQL matches its reference query on generated and edge-case tables."""

import pytest

from lakeworks.plans import (
    corpus,
    corpus_sql,
    crm,
    crm_sql,
    fleet,
    fleet_sql,
    inventory,
    inventory_sql,
    metrics,
    metrics_sql,
    migration,
    migration_sql,
    retrieval,
    retrieval_sql,
    training,
    training_sql,
    uploads,
    uploads_sql,
)
from tests.support import assert_matches_sql, get_physical_plan

REFERENCE_SQL_BY_JOB = {
    crm.sync_and_report: crm_sql.SYNCED_STAGE_REPORT,
    crm.ingest_objects: crm_sql.INGESTED_RECORDS,
    crm.record_scan: crm_sql.RECORD_IDS_AND_NAMES,
    crm.ingest_rejects: crm_sql.REJECTED_RECORDS,
    crm.infer_schemas: crm_sql.INFERRED_SCHEMAS,
    crm.snapshot_overwrite: crm_sql.FULL_QUOTE_EXTRACT,
    crm.recent_changes: crm_sql.RECENT_CHANGES,
    crm.upsert_by_arrival: crm_sql.OPPORTUNITIES_BY_ARRIVAL,
    crm.upsert_by_time: crm_sql.ORDERS_BY_TIME,
    crm.upsert_some_columns: crm_sql.OPPORTUNITIES_WITH_NEW_NAMES,
    crm.merge_audit: crm_sql.MERGE_AUDIT,
    crm.stage_report_gross: crm_sql.STAGE_REPORT_GROSS,
    crm.stage_report_net: crm_sql.STAGE_REPORT_NET,
    crm.opportunity_detail: crm_sql.OPPORTUNITY_DETAIL,
    crm.stage_reach: crm_sql.EXACT_DISTINCT_BY_STAGE,
    crm.stage_history: crm_sql.STAGE_HISTORY,
    crm.account_summary: crm_sql.ACCOUNT_SUMMARY,
    crm.orphan_children: crm_sql.ORPHAN_RECORDS,
    migration.load_staged_orders: migration_sql.LOADED_ORDERS,
    retrieval.embed_texts: retrieval_sql.HASHED_EMBEDDINGS,
    retrieval.load_passages: retrieval_sql.LOADED_PASSAGES,
    retrieval.exact_neighbors: retrieval_sql.EXACT_NEIGHBORS,
    retrieval.assign_cells: retrieval_sql.ASSIGNED_CELLS,
    retrieval.recall_by_probes: retrieval_sql.RECALL_BY_PROBES,
    retrieval.build_prompts: retrieval_sql.PROMPTS,
    uploads.extract_pages: uploads_sql.PAGE_TEXTS,
    uploads.ask_files: uploads_sql.BEST_ANSWERS,
    uploads.search_files: uploads_sql.SIMILAR_SENTENCES,
    uploads.image_counts: uploads_sql.IMAGE_COUNTS,
    uploads.read_distinct_images: uploads_sql.DISTINCT_IMAGES,
    uploads.harvest_images: uploads_sql.EXPORTED_IMAGES,
    corpus.split_sentences: corpus_sql.SENTENCES,
    corpus.slice_texts: corpus_sql.SLICES,
    corpus.search_sentences: corpus_sql.SIMILAR_SENTENCES,
    corpus.find_pattern_entities: corpus_sql.PATTERN_ENTITIES,
    corpus.find_candidate_phrases: corpus_sql.CANDIDATE_PHRASES,
    corpus.count_known_entities: corpus_sql.KNOWN_ENTITY_COUNTS,
    corpus.entities_by_label: corpus_sql.ENTITIES_BY_LABEL,
    corpus.key_phrases_by_role: corpus_sql.KEY_PHRASES_BY_ROLE,
    training.dataset_splits: training_sql.DATASET_SPLITS,
    inventory.resource_inventory: inventory_sql.RESOURCES,
    inventory.coverage: inventory_sql.COVERAGE,
    inventory.usage_by_service: inventory_sql.USAGE_BY_SERVICE,
    inventory.state_counts: inventory_sql.STATE_COUNTS,
    inventory.json_report: inventory_sql.RESOURCE_DOCUMENTS,
    inventory.changes: inventory_sql.CHANGES,
    metrics.event_metrics: metrics_sql.WEEKLY_VALUES,
    metrics.serve_requests: metrics_sql.SERVED_RESULTS,
    fleet.parse_readings: fleet_sql.PARSED_READINGS,
    fleet.idle_devices: fleet_sql.IDLE_DEVICES,
    fleet.idle_spells: fleet_sql.IDLE_PERIODS,
    fleet.job_placement: fleet_sql.JOB_PLACEMENT,
    fleet.wait_for_capacity: fleet_sql.WAIT_FOR_CAPACITY,
    fleet.fleet_fit: fleet_sql.FLEET_FIT,
    fleet.backlog_order: fleet_sql.BACKLOG_ORDER,
    fleet.demand_and_supply: fleet_sql.DEMAND_AND_SUPPLY,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job, stored_plans):
    result = job(spark, data_dir)
    assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_JOB[job])
    plan = "\n".join([*stored_plans, get_physical_plan(result)])
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize(
    "job",
    [
        fleet.idle_spells,
        fleet.job_placement,
        fleet.wait_for_capacity,
        fleet.backlog_order,
    ],
)
def test_ordered_jobs_handle_skewed_host_across_partitions(
    spark, awkward_dir, many_slices, job
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, REFERENCE_SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job",
    [
        crm.upsert_by_time,
        crm.orphan_children,
        corpus.count_known_entities,
        fleet.fleet_fit,
        inventory.state_counts,
        inventory.changes,
        metrics.serve_requests,
        uploads.ask_files,
        uploads.harvest_images,
    ],
)
def test_job_matches_reference_sql_without_broadcast_joins(
    spark, awkward_dir, no_broadcasts, job
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, REFERENCE_SQL_BY_JOB[job])


@pytest.mark.parametrize(
    ("job", "tile_bytes"),
    [(retrieval.exact_neighbors, 20_000), (corpus.search_sentences, 1_000)],
)
def test_tiled_search_matches_reference_sql(
    spark, awkward_dir, settings, job, tile_bytes, capsys
):
    settings("spark.lakeworks.broadcastBytes", str(tile_bytes))
    result = job(spark, awkward_dir)
    result.explain()
    assert "FlatMapCoGroupsInArrow" in capsys.readouterr().out
    assert_matches_sql(result, awkward_dir, REFERENCE_SQL_BY_JOB[job])
