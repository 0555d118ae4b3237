"""Every job with a SQL statement of its result equals that statement run in DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from vigilkit.plans import ingest, ingredients, narratives, patients, periodic, reports, signals, streams, summaries, triage

# (job, SQL statement, key columns used to line rows up)
CASES = {
    "report_severity": (reports.report_severity, reports.REPORT_SEVERITY_SQL, ["report_seq"]),
    "flag_reports": (reports.flag_reports, reports.FLAG_REPORTS_SQL, ["report_seq"]),
    "label_reports": (reports.label_reports, reports.LABEL_REPORTS_SQL, ["report_seq"]),
    "report_scores": (reports.report_scores, reports.REPORT_SCORES_SQL, ["report_seq"]),
    "pair_risk": (reports.pair_risk, reports.PAIR_RISK_SQL, ["drug_name", "adverse_event"]),
    "top_pairs_by_risk": (reports.top_pairs_by_risk, reports.TOP_PAIRS_BY_RISK_SQL, ["rank"]),
    "top_reports_per_drug": (reports.top_reports_per_drug, reports.TOP_REPORTS_PER_DRUG_SQL,
                             ["drug_name", "rank"]),
    "search_reports": (reports.search_reports, reports.SEARCH_REPORTS_SQL, ["rank"]),
    "saved_search_results": (reports.saved_search_results, reports.SAVED_SEARCH_RESULTS_SQL,
                             ["search_id", "rank"]),
    "recent_reports": (reports.recent_reports, reports.RECENT_REPORTS_SQL, ["report_seq"]),
    "kpis": (summaries.kpis, summaries.KPIS_SQL, None),
    "heatmap": (summaries.heatmap, summaries.HEATMAP_SQL, ["drug_name", "adverse_event"]),
    "event_stats": (summaries.event_stats, summaries.EVENT_STATS_SQL, None),
    "event_stats_all_events": (summaries.event_stats_all_events, summaries.EVENT_STATS_ALL_EVENTS_SQL,
                               ["adverse_event"]),
    "drug_severity_ranking": (summaries.drug_severity_ranking, summaries.DRUG_SEVERITY_RANKING_SQL,
                              ["drug_name"]),
    "drug_summary": (summaries.drug_summary, summaries.DRUG_SUMMARY_SQL, ["drug_name"]),
    "monthly_drug_volume": (summaries.monthly_drug_volume, summaries.MONTHLY_DRUG_VOLUME_SQL,
                            ["drug_name", "month"]),
    "report_quality_counts": (summaries.report_quality_counts, summaries.REPORT_QUALITY_COUNTS_SQL,
                              ["column_name"]),
    "duplicate_report_groups": (summaries.duplicate_report_groups, summaries.DUPLICATE_REPORT_GROUPS_SQL,
                                ["first_seq"]),
    "repeat_patient_pairs": (summaries.repeat_patient_pairs, summaries.REPEAT_PATIENT_PAIRS_SQL,
                             ["drug_name", "adverse_event"]),
    "approx_top_pairs": (summaries.approx_top_pairs, summaries.APPROX_TOP_PAIRS_SQL, ["rank"]),
    "contingency_tables": (signals.contingency_tables, signals.CONTINGENCY_TABLES_SQL,
                           ["drug_name", "adverse_event"]),
    "prr_all_pairs": (signals.prr_all_pairs, signals.PRR_ALL_PAIRS_SQL, ["drug_name", "adverse_event"]),
    "prr_requested_pairs": (signals.prr_requested_pairs, signals.PRR_REQUESTED_PAIRS_SQL, ["watch_id"]),
    "prr_distinct_pairs": (signals.prr_distinct_pairs, signals.PRR_DISTINCT_PAIRS_SQL,
                           ["drug_name", "adverse_event"]),
    "prr_by_year": (signals.prr_by_year, signals.PRR_BY_YEAR_SQL, ["year", "drug_name", "adverse_event"]),
    "stratified_prr": (signals.stratified_prr, signals.STRATIFIED_PRR_SQL,
                       ["sex_group", "age_band", "drug_name", "adverse_event"]),
    "reporting_odds_ratio": (signals.reporting_odds_ratio, signals.REPORTING_ODDS_RATIO_SQL,
                             ["drug_name", "adverse_event"]),
    "prr_chi_squared": (signals.prr_chi_squared, signals.PRR_CHI_SQUARED_SQL, ["drug_name", "adverse_event"]),
    "pair_signal_summary": (signals.pair_signal_summary, signals.PAIR_SIGNAL_SUMMARY_SQL,
                            ["drug_name", "adverse_event"]),
    "signal_first_detected": (signals.signal_first_detected, signals.SIGNAL_FIRST_DETECTED_SQL,
                              ["drug_name", "adverse_event"]),
    "monthly_counts": (signals.monthly_counts, signals.MONTHLY_COUNTS_SQL, ["drug_name", "adverse_event", "month"]),
    "dense_month_grid": (signals.dense_month_grid, signals.DENSE_MONTH_GRID_SQL,
                         ["drug_name", "adverse_event", "x"]),
    "trend_slopes": (signals.trend_slopes, signals.TREND_SLOPES_SQL, ["drug_name", "adverse_event"]),
    "signal_trends": (signals.signal_trends, signals.SIGNAL_TRENDS_SQL, ["drug_name", "adverse_event"]),
    "watch_pair_trends": (signals.watch_pair_trends, signals.WATCH_PAIR_TRENDS_SQL, ["watch_id"]),
    "observed_pair_trends": (signals.observed_pair_trends, signals.OBSERVED_PAIR_TRENDS_SQL, ["drug_name", "adverse_event"]),
    "pool_legacy_reports": (ingest.pool_legacy_reports, ingest.POOL_LEGACY_REPORTS_SQL, ["source", "source_id"]),
    "triage_case_drift": (triage.triage_case_drift, triage.TRIAGE_CASE_DRIFT_SQL, ["feature", "week"]),
    "alerts": (signals.alerts, signals.ALERTS_SQL, ["position"]),
    "triaged_pairs": (signals.triaged_pairs, signals.TRIAGED_PAIRS_SQL, ["drug_name", "adverse_event"]),
    "top_pairs_by_triage": (signals.top_pairs_by_triage, signals.TOP_PAIRS_BY_TRIAGE_SQL, ["rank"]),
    "top_pairs_by_prr": (signals.top_pairs_by_prr, signals.TOP_PAIRS_BY_PRR_SQL, ["rank"]),
    "ingredient_pairs": (ingredients.ingredient_pairs, ingredients.INGREDIENT_PAIRS_SQL, ["ingredient", "adverse_event"]),
    "ingredient_interactions": (ingredients.ingredient_interactions, ingredients.INGREDIENT_INTERACTIONS_SQL,
                                ["ingredient_a", "ingredient_b", "adverse_event"]),
    "safety_update_tables": (periodic.safety_update_tables, periodic.SAFETY_UPDATE_TABLES_SQL,
                             ["level", "drug_name", "adverse_event"]),
    "case_narratives": (narratives.case_narratives, narratives.CASE_NARRATIVES_SQL, ["report_seq"]),
    "upload_receipts": (ingest.upload_receipts, ingest.UPLOAD_RECEIPTS_SQL, ["upload_id"]),
    "conform_legacy_reports": (ingest.conform_legacy_reports, ingest.CONFORM_LEGACY_REPORTS_SQL, ["legacy_id"]),
    "upload_changes": (ingest.upload_changes, ingest.UPLOAD_CHANGES_SQL, ["upload_id"]),
    "analysis_reports": (ingest.analysis_reports, ingest.ANALYSIS_REPORTS_SQL, ["report_seq"]),
    "case_evidence": (patients.case_evidence, patients.CASE_EVIDENCE_SQL, ["case_id"]),
    "prescribing_cascades": (patients.prescribing_cascades, patients.PRESCRIBING_CASCADES_SQL,
                             ["drug_name", "adverse_event", "treatment_drug"]),
    "category_codes": (triage.category_codes, triage.CATEGORY_CODES_SQL, ["feature", "value"]),
    "age_standardization": (triage.age_standardization, triage.AGE_STANDARDIZATION_SQL, None),
    "split_reports": (triage.split_reports, triage.SPLIT_REPORTS_SQL, ["report_seq"]),
    "encode_cases": (triage.encode_cases, triage.ENCODE_CASES_SQL, ["case_id"]),
    "evaluate_triage_model": (triage.evaluate_triage_model, triage.EVALUATE_TRIAGE_MODEL_SQL, ["label"]),
    "report_totals_stream": (streams.report_totals_stream, streams.REPORT_TOTALS_STREAM_SQL, None),
    "report_pair_counts_stream": (streams.report_pair_counts_stream, streams.REPORT_PAIR_COUNTS_STREAM_SQL,
                                  ["drug_name", "adverse_event"]),
    "monthly_counts_stream": (streams.monthly_counts_stream, streams.MONTHLY_COUNTS_STREAM_SQL,
                              ["drug_name", "adverse_event", "month"]),
    "serious_volume_stream": (streams.serious_volume_stream, streams.SERIOUS_VOLUME_STREAM_SQL, ["day"]),
    "triaged_pairs_stream": (streams.triaged_pairs_stream, streams.TRIAGED_PAIRS_STREAM_SQL,
                             ["drug_name", "adverse_event"]),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_root, folder, name):
    job, sql, key = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir, key)
