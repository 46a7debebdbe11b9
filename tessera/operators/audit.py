"""Audit-log queries: who did what in the catalog, accounts and storage.

All filters compare text exactly (case counts) and keep repeated deliveries,
because audit counts are about events as delivered. Plain-column filters
(``service_name``, ``action_name``, ``audit_level``) are applied before any
map or struct access so they push down to the Parquet scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import iso_date, year_month

CATALOG_SERVICE = "unityCatalog"
ACCOUNT_LEVEL = "ACCOUNT_LEVEL"
WORKSPACE_LEVEL = "WORKSPACE_LEVEL"

# What a permission change of a table lists for each principal.
CHANGES_SCHEMA = "array<struct<principal: string, add: array<string>, remove: array<string>>>"

# Columns of the audit log in table order.
AUDIT_COLUMNS = (
    "event_id", "version", "event_time", "event_date", "workspace_id", "account_id",
    "source_ip_address", "user_agent", "session_id", "user_identity", "service_name",
    "action_name", "request_id", "request_params", "response", "audit_level",
)


def _rest(*leading: str) -> list[str]:
    """Audit columns not already named, so that each column appears once."""
    return [c for c in AUDIT_COLUMNS if c not in leading]


def distinct_services(audit: DataFrame) -> DataFrame:
    return audit.select("service_name").distinct()


def action_counts(audit: DataFrame, service: str = CATALOG_SERVICE) -> DataFrame:
    """Events per action of one service, largest first, ties by name."""
    return (
        audit.where(F.col("service_name") == service)
        .groupBy("action_name")
        .agg(F.count(F.lit(1)).alias("action_count"))
        .select("action_count", "action_name")
        .orderBy(F.desc("action_count"), F.asc("action_name"))
    )


def table_access(audit: DataFrame, service: str = CATALOG_SERVICE) -> DataFrame:
    """Every ``getTable`` event of the catalog service, in time order."""
    return (
        audit.where((F.col("service_name") == service) & (F.col("action_name") == "getTable"))
        .select(*AUDIT_COLUMNS)
        .orderBy("event_time", "event_id")
    )


def _account_actions(audit: DataFrame, service: str, actions: list[str]) -> DataFrame:
    return audit.where(
        (F.col("service_name") == service)
        & (F.col("audit_level") == ACCOUNT_LEVEL)
        & F.col("action_name").isin(actions)
    )


def permission_changes(audit: DataFrame, service: str = CATALOG_SERVICE) -> DataFrame:
    """Account-level permission and share-permission updates with the requester."""
    lead = ("event_time", "action_name", "request_params")
    return (
        _account_actions(audit, service, ["updatePermissions", "updateSharePermissions"])
        .select(
            "event_time", "action_name", F.col("user_identity.email").alias("requester"),
            "request_params", *_rest(*lead),
        )
        .orderBy("action_name", "event_time", "event_id")
    )


def catalog_changes(audit: DataFrame, service: str = CATALOG_SERVICE) -> DataFrame:
    """Account-level catalog creations, deletions and updates."""
    lead = ("event_time", "action_name", "request_params")
    return (
        _account_actions(audit, service, ["createCatalog", "deleteCatalog", "updateCatalog"])
        .select(
            "event_time", "action_name", F.col("user_identity.email").alias("requester"),
            "request_params", *_rest(*lead),
        )
        .orderBy("action_name", "event_time", "event_id")
    )


def _location_base(audit: DataFrame, action: str) -> DataFrame:
    return audit.where(F.col("action_name") == action)


def locations_created(audit: DataFrame) -> DataFrame:
    """``createExternalLocation`` requests with their parameters; failures kept."""
    p = F.col("request_params")
    return _location_base(audit, "createExternalLocation").select(
        "event_time", "event_date",
        year_month("event_date").alias("year_month"),
        F.col("user_identity.email").alias("user_email"),
        "service_name", "action_name", "request_id",
        p["name"].alias("external_location_name"),
        p["skip_validation"].alias("skip_validation"),
        p["credential_name"].alias("credential_name"),
        p["url"].alias("url"),
        p["workspace_id"].alias("workspace_id"),
        p["metastore_id"].alias("metastore_id"),
        F.col("response.status_code").alias("status_code"),
    )


def locations_read(audit: DataFrame) -> DataFrame:
    """``getExternalLocation`` events, one row per event."""
    p = F.col("request_params")
    return _location_base(audit, "getExternalLocation").select(
        "event_time", "event_date",
        year_month("event_date").alias("year_month"),
        F.col("user_identity.email").alias("user_email"),
        "service_name", "action_name", "request_id", "request_params",
        p["name_arg"].alias("external_location_name"),
        p["workspace_id"].alias("workspace_id"),
        p["metastore_id"].alias("metastore_id"),
        F.col("response.status_code").alias("status_code"),
    )


def location_usage(audit: DataFrame) -> DataFrame:
    """Reads per external location: successes, failures, users and time span."""
    ok = F.col("response.status_code") == 200
    return (
        _location_base(audit, "getExternalLocation")
        .select(
            F.col("request_params")["name_arg"].alias("external_location_name"),
            F.coalesce(ok, F.lit(False)).alias("ok"),
            F.col("user_identity.email").alias("email"),
            "event_time",
        )
        .groupBy("external_location_name")
        .agg(
            F.count(F.when(F.col("ok"), 1)).alias("reads"),
            F.count(F.when(~F.col("ok"), 1)).alias("failed_reads"),
            F.countDistinct("email").alias("users"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def group_removals(audit: DataFrame) -> DataFrame:
    """``removeGroup`` events of the accounts service at either level."""
    level = F.col("audit_level")
    lead = ("event_time", "action_name")
    return (
        audit.where(
            (F.col("service_name") == "accounts")
            & (F.col("action_name") == "removeGroup")
            & level.isin(ACCOUNT_LEVEL, WORKSPACE_LEVEL)
        )
        .select(
            "event_time", "action_name",
            F.col("user_identity.email").alias("requester"),
            F.col("request_params")["targetGroupId"].alias("deleted_group_id"),
            F.when(level == ACCOUNT_LEVEL, F.lit("deleted from account console"))
            .when(level == WORKSPACE_LEVEL, F.lit("deleted from workspace"))
            .alias("scenario"),
            *_rest(*lead),
        )
        .orderBy("audit_level", "event_time", "event_id")
    )


def owner_changes(audit: DataFrame, service: str = CATALOG_SERVICE) -> DataFrame:
    """Account-level metastore updates that name an owner, earliest first."""
    owner = F.col("request_params")["owner"]
    lead = ("event_time", "action_name")
    return (
        _account_actions(audit, service, ["updateMetastore"])
        .where(owner.isNotNull())
        .select(
            "event_time", "action_name",
            F.col("user_identity.email").alias("requester"),
            owner.alias("new_metastore_owner_admin"),
            *_rest(*lead),
        )
        .orderBy("event_time", "event_id")
    )


def active_users(audit: DataFrame) -> DataFrame:
    """Distinct (day, month, workspace, email) rows; a NULL email is one value."""
    return audit.select(
        F.col("event_date").alias("Date"),
        year_month("event_date").alias("year_month"),
        "workspace_id",
        F.col("user_identity.email").alias("user_email"),
    ).distinct()


# The four grains of active users: by day and by month, per workspace and for the account.
_USER_GRAINS = [["day", "workspace_id"], ["day"], ["month", "workspace_id"], ["month"]]


def _active_user_grains(users: DataFrame, count: Column, grains: list[list[str]] = _USER_GRAINS) -> DataFrame:
    """``count`` of users per grain, in one grouping-sets aggregation of rows ``(event_date, workspace_id, ...)``."""
    dated = users.withColumns({"day": iso_date("event_date"), "month": year_month("event_date")})
    agg = dated.groupingSets(grains, "day", "month", "workspace_id").agg(
        count.alias("active_users"), F.grouping("day").alias("g_day"), F.grouping("workspace_id").alias("g_ws")
    )
    return agg.select(
        F.when(F.col("g_day") == 0, F.lit("day")).otherwise(F.lit("month")).alias("grain"),
        F.when(F.col("g_day") == 0, F.col("day")).otherwise(F.col("month")).alias("period"),
        F.when(F.col("g_ws") == 1, F.lit("ALL")).otherwise(F.col("workspace_id")).alias("workspace_id"),
        F.col("active_users").cast("bigint").alias("active_users"),
    )


def _user_events(audit: DataFrame) -> DataFrame:
    email = F.col("user_identity.email")
    return audit.where(email.isNotNull()).select("event_date", "workspace_id", email.alias("user_email"))


def _active_days(months: DataFrame) -> DataFrame:
    """``(event_date, workspace_id, new)``: one row for each bit of ``days``; ``new`` marks the first of the month."""
    dated = months.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(30)))).where(F.getbit("days", "day") == 1)
    earlier = F.expr("days & (shiftleft(1L, day) - 1)")
    return dated.select(F.date_add("month_start", "day").alias("event_date"), "workspace_id", (earlier == 0).alias("new"))


def active_user_counts(audit: DataFrame) -> DataFrame:
    """Exact daily and monthly active users per workspace and for the account.

    The log is first reduced to one row for each user, workspace and month,
    with a bit for each active day. Only these rows and their union over
    workspaces are shuffled with the user; both combine map-side, so a very
    active identity costs one row per month and workspace, not one per event.
    Each user then counts once in each day, and in the month on the first day.
    """
    # Events without a date are one day of a month without a date.
    day_bit = F.expr("shiftleft(1L, coalesce(dayofmonth(event_date), 1) - 1)")
    months = (
        _user_events(audit)
        .groupBy(F.trunc("event_date", "month").alias("month_start"), "workspace_id", "user_email")
        .agg(F.bit_or(day_bit).alias("days"))
    )
    account = months.groupBy("month_start", "user_email").agg(F.bit_or("days").alias("days"), F.lit(None).cast("string").alias("workspace_id"))
    count = F.when(F.grouping("day") == 0, F.count(F.lit(1))).otherwise(F.count_if("new"))
    per_workspace, overall = ([g for g in _USER_GRAINS if ("workspace_id" in g) == named] for named in (True, False))
    return _active_user_grains(_active_days(months), count, per_workspace).unionByName(
        _active_user_grains(_active_days(account), count, overall)
    )


def daily_user_sketches(audit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(event_date, workspace_id, users)``: a HyperLogLog sketch of each workspace's users of a day.

    A sketch takes a few bytes for each user up to a fixed size, so many quiet
    workspaces need little memory. ``rsd`` is the relative standard deviation
    of an estimate from merged sketches.
    """
    precision = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    # Sketches leave out empty text, so they take a hash of it.
    users = F.hll_sketch_agg(F.xxhash64("user_email"), precision)
    return _user_events(audit).groupBy("event_date", "workspace_id").agg(users.alias("users"))


def active_user_counts_approx(audit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`active_user_counts` with mergeable sketches per group.

    No exact distinct step: each task builds sketches of bounded size and only
    sketches are shuffled, so the cost does not grow with the number of
    distinct users of a hot workspace. Months and the account merge the
    sketches of days and workspaces. ``rsd`` is the relative standard
    deviation of each estimate.
    """
    return _active_user_grains(daily_user_sketches(audit, rsd), F.hll_sketch_estimate(F.hll_union_agg("users")))


def failed_requests(audit: DataFrame) -> DataFrame:
    """Failed requests per day, service and action, with their share of all requests.

    A request failed when its response status is present and not 200;
    4xx and 5xx are also counted apart. ``failing_identities`` counts the
    distinct emails behind the failures. Only (day, service, action)
    groups with at least one failure are returned. One aggregation with
    map-side combining, so a very active identity or service costs no
    more than its partial rows.
    """
    status = F.col("response.status_code")
    failed = status.isNotNull() & (status != 200)
    per = audit.groupBy("event_date", "service_name", "action_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(failed, 1)).alias("failed_requests"),
        F.count(F.when((status >= 400) & (status < 500), 1)).alias("client_errors"),
        F.count(F.when(status >= 500, 1)).alias("server_errors"),
        F.countDistinct(F.when(failed, F.col("user_identity.email"))).alias("failing_identities"),
    )
    return per.where(F.col("failed_requests") > 0).select(
        "event_date", "service_name", "action_name", "requests", "failed_requests", "client_errors",
        "server_errors", (F.col("failed_requests") / F.col("requests")).alias("failure_rate"),
        "failing_identities",
    )


def table_grants(audit: DataFrame, service: str = CATALOG_SERVICE) -> DataFrame:
    """Privileges on tables that principals hold after all recorded changes, who granted them, and when they last read the table.

    A privilege is held if it was added after it was last removed and after its
    table was last deleted; within one event, removal wins. Only the latest
    event of each kind counts, so the log needs no replay in order and repeated
    deliveries change nothing.
    """
    table = F.col("request_params")["full_name_arg"]
    events = audit.where(
        (F.col("service_name") == service)
        & F.col("action_name").isin("updatePermissions", "deleteTable", "getTable")
        & (F.col("response.status_code") == 200)
        & table.isNotNull()
    ).select("action_name", table.alias("table_name"), F.struct("event_time", "event_id").alias("at"), F.col("user_identity.email").alias("email"), "request_params")
    # As the only element of a list, so that text after the document makes it malformed.
    listed = F.from_json(F.concat(F.lit("["), F.col("request_params")["changes"], F.lit("]")), f"array<{CHANGES_SCHEMA}>")
    changes = events.where(F.col("action_name") == "updatePermissions").select(
        "table_name", "at", "email", F.explode(F.try_element_at(listed, F.lit(1))).alias("change")
    )
    named = lambda kind, added: F.transform(
        F.coalesce(f"change.{kind}", F.array().cast("array<string>")), lambda p: F.struct(p.alias("privilege"), F.lit(added).alias("added"))
    )
    steps = changes.select(
        "table_name", "at", "email", "change.principal", F.explode(F.concat(named("add", True), named("remove", False))).alias("step")
    ).select("*", "step.*")
    held = (
        steps.dropna(subset=["principal", "privilege"])
        .groupBy("table_name", "principal", "privilege")
        .agg(F.max(F.when(F.col("added"), F.struct("at", "email"))).alias("grant"), F.max(F.when(~F.col("added"), F.col("at"))).alias("removed"))
        .where(F.col("grant").isNotNull() & (F.col("removed").isNull() | (F.col("grant.at") > F.col("removed"))))
    )
    deleted = events.where(F.col("action_name") == "deleteTable").groupBy("table_name").agg(F.max("at").alias("deleted"))
    reads = events.where(F.col("action_name") == "getTable").groupBy("table_name", F.col("email").alias("principal")).agg(F.max("at.event_time").alias("last_read"))
    left = held.join(deleted, "table_name", "left").where(F.col("deleted").isNull() | (F.col("grant.at") > F.col("deleted")))
    return left.join(reads, ["table_name", "principal"], "left").select(
        "table_name", "principal", "privilege", F.col("grant.at.event_time").alias("granted_at"), F.col("grant.email").alias("granted_by"), "last_read"
    )
