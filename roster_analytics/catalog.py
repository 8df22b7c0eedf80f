"""Registry of all jobs, indexed by area and by name. Defines the jobs available in the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from roster_analytics.plans.analysis import compliance, contests, estimates, placement
from roster_analytics.plans.audits import fetches, lists, reconciliation, source_files
from roster_analytics.plans.matching import corrections, names, spellings
from roster_analytics.plans.models import (
    anomalies,
    district_types,
    effects,
    gender,
    risk,
)
from roster_analytics.plans.refresh import (
    candidates,
    chain,
    crawling,
    districts,
    documents,
    monitoring,
    report,
    responses,
    seats,
)
from roster_analytics.plans.revisions import changes, history, merging
from roster_analytics.plans.traces import report as report_traces
from roster_analytics.plans.traces import requests as request_traces
from roster_analytics.plans.traces import responses as response_traces
from roster_analytics.plans.traces import seats as seat_traces
from roster_analytics.streaming import candidates as live_candidates
from roster_analytics.streaming import crawl_health

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, tuple[Job, ...]] = {
    "refresh": (
        chain.refresh_from_addresses,
        chain.full_refresh,
        chain.seats_from_documents,
        chain.candidates_from_sources,
        chain.refresh_from_rows,
        report.report_from_published,
        report.representation_report,
        seats.district_seats,
        candidates.clean_candidates,
        responses.extract_candidates,
        districts.district_routes,
        districts.request_ids,
        crawling.fetch_responses,
        crawling.download_sources,
        documents.read_district_workbooks,
        documents.read_regency_workbooks,
        documents.read_seat_pages,
        documents.html_text_nodes,
        monitoring.profile_tables,
        monitoring.preview_candidates,
        monitoring.coverage_check,
        crawling.retry_queue,
        monitoring.profile_inputs,
        monitoring.preview_inputs,
    ),
    "audits": (
        fetches.response_outcomes,
        source_files.source_header_audit,
        fetches.cell_layout_drift,
        source_files.seat_cell_rejects,
        reconciliation.ambiguous_seat_keys,
        reconciliation.unmatched_districts,
        reconciliation.coverage_by_request,
        lists.ballot_number_audit,
        lists.pooled_verdict_errors,
        lists.uncertain_verdicts,
        lists.audit_sample,
        source_files.district_sheet_faults,
        fetches.site_outages,
    ),
    "analysis": (
        contests.regency_report_by_code,
        compliance.party_compliance_rollup,
        compliance.province_representation,
        compliance.quota_shortfall,
        compliance.quota_rule_sweep,
        placement.women_placement_check,
        placement.women_by_ballot_position,
        contests.list_fill_by_district_size,
        contests.district_competition,
        contests.uncontested_districts,
        compliance.worst_lists_per_party,
        estimates.approx_distinct_coverage,
        estimates.approx_women_share_quantiles,
    ),
    "revisions": (
        merging.dedupe_candidates,
        merging.upsert_candidate_lists,
        merging.upsert_district_seats,
        merging.incremental_report_refresh,
        changes.candidate_changes,
        changes.verdict_changes,
        history.ballot_slot_history,
        history.daily_compliance_trend,
        history.compact_fetch_log,
    ),
    "matching": (
        spellings.district_name_repair,
        names.frequent_candidate_names,
        names.multiple_candidacies,
        names.similar_candidate_names,
        names.candidate_identity_clusters,
        spellings.party_alias_clusters,
        corrections.corrected_verdicts,
    ),
    "models": (
        effects.party_province_effects,
        gender.infer_missing_gender,
        risk.quota_risk_model,
        district_types.district_profile_clusters,
        anomalies.suspicious_responses,
    ),
    "streaming": (
        live_candidates.stream_candidate_ingest,
        live_candidates.stream_quota_monitor,
        crawl_health.stream_coverage_progress,
        crawl_health.stream_fetch_health,
        crawl_health.stream_failure_bursts,
    ),
    "traces": (
        report_traces.party_spellings,
        report_traces.gender_spellings,
        report_traces.district_spellings,
        report_traces.district_names_by_tier,
        report_traces.genders_by_tier,
        report_traces.counted_groups,
        report_traces.seated_groups,
        report_traces.measured_lists,
        report_traces.fill_ratios,
        report_traces.quota_targets,
        report_traces.quota_minimums,
        report_traces.quota_statuses,
        request_traces.distinct_sheet_rows,
        request_traces.tier_routes,
        request_traces.districts_on_route,
        request_traces.code_requests,
        request_traces.request_tiers,
        response_traces.json_responses,
        response_traces.complete_responses,
        response_traces.response_payloads,
        response_traces.response_rows,
        response_traces.district_readings,
        response_traces.name_readings,
        response_traces.ballot_readings,
        seat_traces.workbook_cells,
        seat_traces.page_table_cells,
        seat_traces.seat_lines,
        seat_traces.filled_seat_lines,
        seat_traces.regency_sheet,
        seat_traces.regency_rows,
        seat_traces.allocation_cells,
        seat_traces.regency_district_names,
        seat_traces.seat_origins,
        seat_traces.trimmed_area_names,
        seat_traces.seat_readings,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}
