"""Planning, history and attempt-log jobs agree with independent SQL over the exported tables."""

import pytest

from tableshift.plans import attempts_jobs as A
from tableshift.plans import planning_jobs as J
from tableshift.plans import planning_sql as S
from tests.oracle import assert_same, data_root

CASES = [
    ("migrate_catalog", J.migrate_catalog, S.MIGRATE_CATALOG),
    ("register_external_tables", J.register_external_tables, S.REGISTER_EXTERNAL_TABLES),
    ("clone_managed_tables", J.clone_managed_tables, S.CLONE_MANAGED_TABLES),
    ("clone_external_paths", J.clone_external_paths, S.CLONE_EXTERNAL_PATHS),
    ("externalize_mounted_tables", J.externalize_mounted_tables, S.EXTERNALIZE_MOUNTED_TABLES),
    ("create_missing_schemas", J.create_missing_schemas, S.CREATE_MISSING_SCHEMAS),
    ("plan_external_locations", J.plan_external_locations, S.PLAN_EXTERNAL_LOCATIONS),
    ("plan_missing_locations", J.plan_missing_locations, S.PLAN_MISSING_LOCATIONS),
    ("sync_tables_job", J.sync_tables_job, S.SYNC_TABLES_JOB),
    ("sync_schemas_job", J.sync_schemas_job, S.SYNC_SCHEMAS_JOB),
    ("drop_impact", J.drop_impact, S.DROP_IMPACT),
    ("schema_drift_report", J.schema_drift_report, S.SCHEMA_DRIFT_REPORT),
    ("inventory_changes", J.inventory_changes, S.INVENTORY_CHANGES),
    ("table_inventory_history", J.table_inventory_history, S.TABLE_INVENTORY_HISTORY),
    ("listing_quarantine", J.listing_quarantine, S.LISTING_QUARANTINE),
    ("migration_status_report", A.migration_status_report, S.MIGRATION_STATUS_REPORT),
    ("resume_migration", A.resume_migration, S.RESUME_MIGRATION),
    ("migration_progress", A.migration_progress, S.MIGRATION_PROGRESS),
    ("migration_wave_plan", A.migration_wave_plan, S.MIGRATION_WAVE_PLAN),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, folder):
    root = data_root() / folder
    assert_same(job(spark, str(root)), sql, root)
