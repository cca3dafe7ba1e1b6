"""Each job against a plain-SQL statement of the same rules, run by DuckDB on
the same tables: the scale-factor set and the set with NULLs and repeated keys."""

from __future__ import annotations

import os

import pytest

from closurepay.plans import jobs
from closurepay.plans import plain_sql as ref
from compare import assert_same_rows

CASES = {
    "clean_closures": ref.CLEAN_CLOSURES_SQL,
    "report_inverted_closures": ref.INVERTED_CLOSURES_SQL,
    "clean_businesses": ref.CLEAN_BUSINESSES_SQL,
    "street_closure_days": ref.STREET_CLOSURE_DAYS_SQL,
    "street_closed_day_counts": ref.STREET_CLOSED_DAY_COUNTS_SQL,
    "daily_business_compensation": ref.DAILY_BUSINESS_COMPENSATION_SQL,
    "business_compensation": ref.BUSINESS_COMPENSATION_SQL,
    "street_compensation": ref.STREET_COMPENSATION_SQL,
    "business_daily_rates": ref.BUSINESS_DAILY_RATES_SQL,
    "compensation_include_last_day": ref.COMPENSATION_INCLUDE_LAST_DAY_SQL,
    "compensation_unpaid_null_area": ref.COMPENSATION_UNPAID_NULL_AREA_SQL,
    "compensation_drop_inverted": ref.COMPENSATION_DROP_INVERTED_SQL,
    "compensation_keep_repeated_ids": ref.COMPENSATION_KEEP_REPEATED_IDS_SQL,
    "compensation_by_policy": ref.COMPENSATION_BY_POLICY_SQL,
    "street_compensation_by_policy": ref.STREET_COMPENSATION_BY_POLICY_SQL,
    "street_compensation_change": ref.STREET_COMPENSATION_CHANGE_SQL,
    "daily_payout_calendar": ref.DAILY_PAYOUT_CALENDAR_SQL,
    "monthly_business_compensation": ref.MONTHLY_BUSINESS_COMPENSATION_SQL,
    "monthly_street_closed_days": ref.MONTHLY_STREET_CLOSED_DAYS_SQL,
    "daily_closed_street_counts": ref.DAILY_CLOSED_STREET_COUNTS_SQL,
    "cumulative_street_compensation": ref.CUMULATIVE_STREET_COMPENSATION_SQL,
    "overlapping_closure_days": ref.OVERLAPPING_CLOSURE_DAYS_SQL,
    "paid_before_establishment": ref.PAID_BEFORE_ESTABLISHMENT_SQL,
    "closed_streets_without_businesses": ref.CLOSED_STREETS_WITHOUT_BUSINESSES_SQL,
    "compensation_by_usage": ref.COMPENSATION_BY_USAGE_SQL,
    "compensation_by_owner": ref.COMPENSATION_BY_OWNER_SQL,
    "reconcile_gold_totals": ref.RECONCILE_GOLD_TOTALS_SQL,
    "unmatched_businesses": ref.UNMATCHED_BUSINESSES_SQL,
    "incomplete_closures": ref.INCOMPLETE_CLOSURES_SQL,
    "late_closure_records": ref.LATE_CLOSURE_RECORDS_SQL,
    "duplicate_closure_records": ref.DUPLICATE_CLOSURE_RECORDS_SQL,
    "closure_duration_by_type": ref.CLOSURE_DURATION_BY_TYPE_SQL,
    "closure_permit_summary": ref.CLOSURE_PERMIT_SUMMARY_SQL,
    "street_code_name_conflicts": ref.STREET_CODE_NAME_CONFLICTS_SQL,
    "raw_row_counts": ref.RAW_ROW_COUNTS_SQL,
    "failed_register_pages": ref.FAILED_REGISTER_PAGES_SQL,
    "empty_business_records": ref.EMPTY_BUSINESS_RECORDS_SQL,
    "superseded_business_versions": ref.SUPERSEDED_BUSINESS_VERSIONS_SQL,
    "business_street_changes": ref.BUSINESS_STREET_CHANGES_SQL,
    "register_completeness_check": ref.REGISTER_COMPLETENESS_CHECK_SQL,
    "raw_closure_profile": ref.RAW_CLOSURE_PROFILE_SQL,
    "street_name_variants": ref.STREET_NAME_VARIANTS_SQL,
    "repeated_register_records": ref.REPEATED_REGISTER_RECORDS_SQL,
    "conflicting_closure_ids": ref.CONFLICTING_CLOSURE_IDS_SQL,
    "ranked_business_compensation": ref.RANKED_BUSINESS_COMPENSATION_SQL,
    "ranked_street_compensation": ref.RANKED_STREET_COMPENSATION_SQL,
    "quarantine_unparseable_closures": ref.QUARANTINE_UNPARSEABLE_CLOSURES_SQL,
    "flatten_business_features": ref.FLATTEN_BUSINESS_FEATURES_SQL,
    "policy_cost_summary": ref.POLICY_COST_SUMMARY_SQL,
    "closure_quarantine_summary": ref.CLOSURE_QUARANTINE_SUMMARY_SQL,
    "street_closure_hotspots": ref.STREET_CLOSURE_HOTSPOTS_SQL,
    "business_register_history": ref.BUSINESS_REGISTER_HISTORY_SQL,
    "compensation_by_register_history": ref.COMPENSATION_BY_REGISTER_HISTORY_SQL,
    "compensation_by_permit": ref.COMPENSATION_BY_PERMIT_SQL,
    "compensation_corrections": ref.COMPENSATION_CORRECTIONS_SQL,
    "compensation_missed_by_spelling": ref.COMPENSATION_MISSED_BY_SPELLING_SQL,
    "unpaid_corner_businesses": ref.UNPAID_CORNER_BUSINESSES_SQL,
    "compensation_statements": ref.COMPENSATION_STATEMENTS_SQL,
    "closure_shift_savings": ref.CLOSURE_SHIFT_SAVINGS_SQL,
}


# Sums of fractional shares: the order of adding shows beyond these decimal places.
DECIMALS = {"compensation_by_permit": 4, "closure_shift_savings": 4}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, table_set):
    from conftest import data_root
    base = os.path.join(data_root(), table_set)
    assert_same_rows(getattr(jobs, name)(spark, base), base, CASES[name], DECIMALS.get(name, 6))
