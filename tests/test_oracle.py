"""Packaged jobs compared with expected-result SQL run in DuckDB over the same tables."""

import pytest

from masquerade.jobs import analytics, audits, disclosure, erasure, oracle_sql as sql, patients, releases, rules, streams, updates
from tests.oracle import compare

CASES = {
    "keyed_hash_names": (rules.keyed_hash_names, sql.PERSON_NAME_HASHES_SQL),
    "keyed_hash_customer_ids": (rules.keyed_hash_customer_ids, sql.ORDER_CUSTOMER_PSEUDONYMS_SQL),
    "tokenize_account_numbers": (rules.tokenize_account_numbers, sql.PERSON_ACCOUNT_TOKENS_SQL),
    "tokenize_desk_account_numbers": (rules.tokenize_desk_account_numbers, sql.VISIT_ACCOUNT_TOKENS_SQL),
    "shift_visit_dates": (rules.shift_visit_dates, sql.SHIFTED_VISIT_DATES_SQL),
    "shift_visit_times": (rules.shift_visit_times, sql.SHIFTED_VISIT_TIMES_SQL),
    "bucketize_ages": (rules.bucketize_ages, sql.AGE_BANDS_SQL),
    "bucketize_heights": (rules.bucketize_heights, sql.HEIGHT_BANDS_SQL),
    "bucketize_balances": (rules.bucketize_balances, sql.BALANCE_BANDS_SQL),
    "truncate_event_times": (rules.truncate_event_times, sql.EVENT_SECONDS_SQL),
    "truncate_local_event_times": (rules.truncate_local_event_times, sql.LOCAL_EVENT_SECONDS_SQL),
    "hash_one_column_of_every_type": (rules.hash_one_column_of_every_type, sql.TYPED_ROWS_STRING_HASHED_SQL),
    "persons_release": (releases.persons_release, sql.PERSONS_RELEASE_SQL),
    "visits_release": (releases.visits_release, sql.VISITS_RELEASE_SQL),
    "typed_rows_release": (releases.typed_rows_release, sql.TYPED_ROWS_RELEASE_SQL),
    "activity_release": (releases.activity_release, sql.ACTIVITY_RELEASE_SQL),
    "release_all_tables": (releases.release_all_tables, sql.RELEASE_COUNTS_SQL),
    "persons_cached_with_stats": (releases.persons_cached_with_stats, sql.PERSONS_CACHED_STATS_SQL),
    "persons_via_hook": (releases.persons_via_hook, sql.PERSONS_CONTACT_CLEANUP_SQL),
    "customers_via_hook": (releases.customers_via_hook, sql.CUSTOMERS_UPPER_NAMES_SQL),
    "orders_join_customers": (releases.orders_join_customers, sql.ORDERS_JOIN_CUSTOMERS_SQL),
    "scan_view": (releases.scan_view, sql.NATION_ROWS_SQL),
    "replace_view": (releases.replace_view, sql.CUSTOMERS_NAME_HASHED_SQL),
    "immutable_view": (releases.immutable_view, sql.NATION_ROWS_SQL),
    "cached_customer_view": (releases.cached_customer_view, sql.CUSTOMERS_RELEASED_SQL),
    "customer_output_stats": (releases.customer_output_stats, sql.CUSTOMER_STATS_SQL),
    "orders_round_robin": (releases.orders_round_robin, sql.ORDERS_ROWS_SQL),
    "orders_by_pseudonym_default_count": (releases.orders_by_pseudonym_default_count, sql.ORDER_CUSTOMER_PSEUDONYMS_SQL),
    "segment_band_accounts": (analytics.segment_band_accounts, sql.SEGMENT_BAND_ACCOUNTS_SQL),
    "site_charge_bands": (analytics.site_charge_bands, sql.SITE_CHARGE_BANDS_SQL),
    "monthly_site_visits": (analytics.monthly_site_visits, sql.MONTHLY_SITE_VISITS_SQL),
    "top_tokens_by_visits": (analytics.top_tokens_by_visits, sql.TOP_TOKENS_SQL),
    "visits_join_persons": (analytics.visits_join_persons, sql.VISITS_JOIN_PERSONS_SQL),
    "daily_active_accounts": (analytics.daily_active_accounts, sql.DAILY_ACTIVE_ACCOUNTS_SQL),
    "persons_equivalence_classes": (analytics.persons_equivalence_classes, sql.PERSON_CLASSES_SQL),
    "customer_fingerprints": (audits.customer_fingerprints, sql.CUSTOMER_FINGERPRINTS_SQL),
    "persons_quarantine": (audits.persons_quarantine, sql.PERSONS_QUARANTINE_SQL),
    "duplicate_visit_rows": (audits.duplicate_visit_rows, sql.VISIT_COPIES_SQL),
    "hash_collision_audit": (audits.hash_collision_audit, sql.ACTIVITY_HASH_COLLISIONS_SQL),
    "token_bijection_audit": (audits.token_bijection_audit, sql.TOKEN_BIJECTION_SQL),
    "shifted_interval_check": (audits.shifted_interval_check, sql.PERSON_DATE_OFFSETS_SQL),
    "activity_stream_to_parquet": (streams.activity_stream_to_parquet, sql.ACTIVITY_RELEASE_SQL),
    "activity_stream_partitioned": (streams.activity_stream_partitioned, sql.ACTIVITY_RELEASE_SQL),
    "events_stream_to_parquet": (streams.events_stream_to_parquet, sql.EVENTS_RELEASE_SQL),
    "activity_hook_stream": (streams.activity_hook_stream, sql.ACTIVITY_EVENT_TYPES_CLEANED_SQL),
    "account_event_counts_stream": (streams.account_event_counts_stream, sql.ACCOUNT_EVENT_COUNTS_SQL),
    "hourly_active_accounts_stream": (streams.hourly_active_accounts_stream, sql.HOURLY_ACTIVE_ACCOUNTS_SQL),
    "visits_token_colocation": (releases.visits_token_colocation, sql.TOKEN_COLOCATION_SQL),
    "private_columns_unprotected": (audits.private_columns_unprotected, sql.PRIVATE_COLUMNS_UNPROTECTED_SQL),
    "stream_equals_batch": (streams.stream_equals_batch, sql.STREAM_BATCH_DIFFERENCES_SQL),
    "visits_stream_with_quarantine": (streams.visits_stream_with_quarantine, sql.VISITS_RELEASE_SQL),
    "rule_domain_violations": (audits.rule_domain_violations, sql.RULE_VIOLATIONS_SQL),
    "validate_all_templates": (audits.validate_all_templates, sql.TEMPLATE_ERRORS_SQL),
    "key_change_sensitivity": (audits.key_change_sensitivity, sql.KEY_SENSITIVITY_SQL),
    "visits_quarantine": (audits.visits_quarantine, sql.VISITS_QUARANTINE_SQL),
    "shift_offset_histogram": (audits.shift_offset_histogram, sql.SHIFT_OFFSET_HISTOGRAM_SQL),
    "persons_balance_diversity": (analytics.persons_balance_diversity, sql.PERSON_BALANCE_DIVERSITY_SQL),
    "visits_equivalence_classes": (analytics.visits_equivalence_classes, sql.VISIT_CLASSES_SQL),
    "typed_rows_metadata": (releases.typed_rows_metadata, sql.TYPED_ROWS_METADATA_SQL),
    "persons_linkage_attack": (disclosure.persons_linkage_attack, sql.PERSONS_LINKAGE_SQL),
    "releases_without_rare_groups": (disclosure.releases_without_rare_groups, sql.SAFE_LEVELS_SQL),
    "patients_by_token": (disclosure.patients_by_token, sql.PATIENTS_BY_TOKEN_SQL),
    "last_event_before_admission": (patients.last_event_before_admission, sql.LAST_EVENT_BEFORE_ADMISSION_SQL),
    "stays_shared_with_infectious_patients": (patients.stays_shared_with_infectious_patients, sql.SHARED_STAYS_SQL),
    "closed_accounts_erased": (erasure.closed_accounts_erased, sql.CLOSED_ACCOUNTS_SQL),
    "device_sessions_stream": (streams.device_sessions_stream, sql.DEVICE_SESSIONS_SQL),
    "private_content_in_columns": (audits.private_content_in_columns, sql.PRIVATE_CONTENT_SQL),
    "visits_release_refreshed": (updates.visits_release_refreshed, sql.VISITS_LATER_RELEASE_SQL),
    "activity_release_by_key_version": (updates.activity_release_by_key_version, sql.ACTIVITY_BY_KEY_VERSION_SQL),
    "hourly_counts_watermarked_stream": (streams.hourly_counts_watermarked_stream, sql.HOURLY_COUNTS_ONE_BATCH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, data_dir, name):
    job, expected = CASES[name]
    compare(job(spark, data_dir), expected, data_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    """The same comparison on a copy of the tables with nulls, repeated rows and repeated keys."""
    job, expected = CASES[name]
    compare(job(spark, odd_dir), expected, odd_dir)


ZONE_SENSITIVE = [
    "shift_visit_times",
    "shift_visit_dates",
    "truncate_event_times",
    "truncate_local_event_times",
    "persons_release",
    "visits_release",
    "typed_rows_release",
    "orders_join_customers",
    "daily_active_accounts",
    "monthly_site_visits",
    "hourly_active_accounts_stream",
    "activity_release_by_key_version",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_job_results_do_not_depend_on_the_session_time_zone(spark, data_dir, name):
    """The same expected SQL holds when the Spark session runs in a daylight-saving zone."""
    job, expected = CASES[name]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        compare(job(spark, data_dir), expected, data_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
