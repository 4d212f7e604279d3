"""Access jobs agree with independent SQL over the exported tables."""

import pytest

from tableshift.plans import access_jobs as J
from tableshift.plans import access_sql as S
from tests.oracle import assert_same, data_root

CASES = [
    ("refresh_current_grants", J.refresh_current_grants, S.REFRESH_CURRENT_GRANTS),
    ("grants_as_of", J.grants_as_of, S.GRANTS_AS_OF),
    ("show_grants", J.show_grants, S.SHOW_GRANTS),
    ("dangling_grants", J.dangling_grants, S.DANGLING_GRANTS),
    ("migrate_grants", J.migrate_grants, S.MIGRATE_GRANTS),
    ("grant_parity_after_migration", J.grant_parity_after_migration, S.GRANT_PARITY_AFTER_MIGRATION),
    ("effective_privileges", J.effective_privileges, S.EFFECTIVE_PRIVILEGES),
    ("current_owners", J.current_owners, S.CURRENT_OWNERS),
    ("audit_grant_authority", J.audit_grant_authority, S.AUDIT_GRANT_AUTHORITY),
    ("grant_log_quarantine", J.grant_log_quarantine, S.GRANT_LOG_QUARANTINE),
    ("transitive_group_membership", J.transitive_group_membership, S.TRANSITIVE_GROUP_MEMBERSHIP),
    ("resolve_names", J.resolve_names, S.RESOLVE_NAMES),
    ("access_check_batch", J.access_check_batch, S.ACCESS_CHECK_BATCH),
    ("nested_access_check", J.nested_access_check, S.NESTED_ACCESS_CHECK),
    ("denied_requests_daily", J.denied_requests_daily, S.DENIED_REQUESTS_DAILY),
    ("check_file_access", J.check_file_access, S.CHECK_FILE_ACCESS),
    ("top_requested_tables", J.top_requested_tables, S.TOP_REQUESTED_TABLES),
    ("readable_tables_per_principal", J.readable_tables_per_principal, S.READABLE_TABLES_PER_PRINCIPAL),
    ("unused_grants", J.unused_grants, S.UNUSED_GRANTS),
    ("approx_heavy_request_tables", J.approx_heavy_request_tables, S.APPROX_HEAVY_REQUEST_TABLES),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, folder):
    root = data_root() / folder
    assert_same(job(spark, str(root)), sql, root)
