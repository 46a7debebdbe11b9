import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.operators import audit as ops
from tessera.plans import audit as plan
from tests.oracle import assert_same

CASES = [
    ("audit_services", plan.audit_services, plan.AUDIT_SERVICES_SQL, False),
    ("audit_action_counts", plan.audit_action_counts, plan.AUDIT_ACTION_COUNTS_SQL, True),
    ("audit_table_access", plan.audit_table_access, plan.AUDIT_TABLE_ACCESS_SQL, True),
    ("audit_permission_changes", plan.audit_permission_changes, plan.AUDIT_PERMISSION_CHANGES_SQL, True),
    ("audit_catalog_changes", plan.audit_catalog_changes, plan.AUDIT_CATALOG_CHANGES_SQL, True),
    ("audit_locations_created", plan.audit_locations_created, plan.AUDIT_LOCATIONS_CREATED_SQL, False),
    ("audit_locations_read", plan.audit_locations_read, plan.AUDIT_LOCATIONS_READ_SQL, False),
    ("external_location_usage", plan.external_location_usage, plan.EXTERNAL_LOCATION_USAGE_SQL, False),
    ("audit_group_removals", plan.audit_group_removals, plan.AUDIT_GROUP_REMOVALS_SQL, True),
    ("audit_owner_changes", plan.audit_owner_changes, plan.AUDIT_OWNER_CHANGES_SQL, True),
    ("active_users", plan.active_users, plan.ACTIVE_USERS_SQL, False),
    ("active_user_counts", plan.active_user_counts, plan.ACTIVE_USER_COUNTS_SQL, False),
    ("audit_failed_requests", plan.audit_failed_requests, plan.AUDIT_FAILED_REQUESTS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd, name, job, sql, ordered):
    assert_same(job(spark, odd), odd, sql, ordered=ordered)


def _user_log(spark):
    """Months of all lengths, repeated events, missing days, workspaces and emails, and a workspace named as the account is."""
    days = ["2024-02-29", "2024-02-01", "2024-01-31", "2024-03-01", "2023-12-31", None]
    rows = [(day, w, u) for i, day in enumerate(days) for j, w in enumerate(["1", "2", "ALL", None]) for k, u in enumerate(["ann", "Ann", "", "bob", None]) if (i + 2 * j + 3 * k) % 4]
    return rows, spark.createDataFrame(rows * 2, "event_date string, workspace_id string, email string").select(
        F.to_date("event_date").alias("event_date"), "workspace_id", F.struct("email").alias("user_identity")
    )


def test_user_counts_of_odd_rows(spark):
    rows, log = _user_log(spark)
    users = {}
    for day, workspace, email in rows:
        if email is not None:
            # The account's own rows are kept apart from those of a workspace of that name.
            for grain, period in (("day", day), ("month", day and day[:7])):
                for scope in ((workspace, False), ("ALL", True)):
                    users.setdefault((grain, period, *scope), set()).add(email)
    expected = [(*key[:3], len(found)) for key, found in users.items()]
    assert sorted(map(tuple, ops.active_user_counts(log).collect()), key=repr) == sorted(expected, key=repr)
    assert ops.active_user_counts(log.limit(0)).count() == 0


def test_users_are_shuffled_by_month_only(spark):
    plan = ops.active_user_counts(_user_log(spark)[1])._jdf.queryExecution().executedPlan().toString()
    by_user = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "user_email" in line]
    assert by_user and not any("event_date" in line or "day#" in line for line in by_user)


def test_approx_counts_within_five_percent(spark, odd):
    exact = {tuple(r[:3]): r[3] for r in plan.active_user_counts(spark, odd).collect()}
    approx = {tuple(r[:3]): r[3] for r in plan.active_user_counts_approx(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, v, approx[k])


def test_sketches_of_few_users_are_small(spark):
    events = spark.range(300).selectExpr("date'2024-01-01' AS event_date", "cast(id % 30 AS string) AS workspace_id", "named_struct('email', if(id < 30, '', string(id))) AS user_identity")
    assert ops.daily_user_sketches(events).selectExpr("max(octet_length(users))").first()[0] < 200
    counts = {(r.grain, r.workspace_id): r.active_users for r in ops.active_user_counts_approx(events).collect()}
    assert counts == {(g, str(w)): 10 for g in ("day", "month") for w in range(30)} | {("day", "ALL"): 271, ("month", "ALL"): 271}


def test_action_counts_other_service(spark, small):
    rows = plan.audit_action_counts(spark, small, service="jobs").collect()
    counts = [r.action_count for r in rows]
    assert counts == sorted(counts, reverse=True)


def _replayed(audit):
    """Grants left after all events in order."""
    used = audit.where("service_name = 'unityCatalog' AND response.status_code = 200 AND request_params['full_name_arg'] IS NOT NULL")
    events = sorted(set(used.selectExpr("event_time", "event_id", "action_name", "request_params['full_name_arg']", "user_identity.email", "request_params['changes']").collect()), key=lambda r: r[:2])
    held, reads = {}, {}
    for time, _, action, table, email, changes in events:
        if action == "getTable":
            reads[table, email] = time
        elif action == "deleteTable":
            held = {k: v for k, v in held.items() if k[0] != table}
        elif action == "updatePermissions":
            try:
                parsed = json.loads(changes or "[]")
            except ValueError:
                continue
            for kind in ("add", "remove"):
                for change in parsed:
                    for privilege in change.get(kind) or []:
                        if change.get("principal") is None or privilege is None:
                            continue
                        key = (table, change["principal"], privilege)
                        if kind == "add":
                            held[key] = (time, email)
                        else:
                            held.pop(key, None)
    return {(*k, *v, reads.get(k[:2])) for k, v in held.items()}


def test_access_review_equals_a_replay(spark, odd, medium):
    for folder in (odd, medium):
        found = [tuple(r) for r in plan.table_access_review(spark, folder).collect()]
        assert len(found) == len(set(found)) > 0
        assert set(found) == _replayed(spark.read.parquet(f"{folder}/audit_events.parquet"))


def test_grants_end_by_removal_and_deletion(spark):
    # Permission changes made up for this test.
    add = lambda *names, who="ann": json.dumps([{"principal": who, "add": list(names)}])
    both = json.dumps([{"principal": "ann", "add": ["MODIFY"], "remove": ["MODIFY"]}, {"principal": None, "add": ["SELECT"]}])
    steps = [
        ("updatePermissions", "t", "root", add("SELECT", "MODIFY")),
        ("updatePermissions", "t", "root", both),
        ("updatePermissions", "t", "boss", add("SELECT")),
        ("updatePermissions", "t", "root", add("ALL") + " junk"),
        ("updatePermissions", "gone", "root", add("SELECT")),
        ("deleteTable", "gone", "root", None),
        ("updatePermissions", "back", "root", add("SELECT", "ALL", who="bob")),
        ("deleteTable", "back", "root", None),
        ("updatePermissions", "back", "root", add("SELECT", None, who="bob")),
        ("getTable", "back", "bob", None),
    ]
    start = dt.datetime(2024, 5, 1)
    rows = [(f"e{i}", start + dt.timedelta(hours=i), *s) for i, s in enumerate(steps)] * 2
    log = spark.createDataFrame(rows, "event_id string, event_time timestamp, action_name string, t string, email string, changes string").select(
        "event_id", "event_time", "action_name", F.lit("unityCatalog").alias("service_name"), F.struct("email").alias("user_identity"),
        F.struct(F.lit(200).alias("status_code")).alias("response"), F.create_map(F.lit("full_name_arg"), "t", F.lit("changes"), "changes").alias("request_params"),
    )
    found = {tuple(r) for r in ops.table_grants(log).collect()}
    at = lambda i: start + dt.timedelta(hours=i)
    assert found == {("t", "ann", "SELECT", at(2), "boss", None), ("back", "bob", "SELECT", at(8), "root", at(9))} == _replayed(log)
