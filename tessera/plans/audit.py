"""Audit-log jobs over a folder of tables, with DuckDB statements of their results.

Each job takes ``(spark, folder)`` and reads ``audit_events`` from that folder.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import audit as ops
from tessera.sources.tables import read_table


def _audit(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_events")


def audit_services(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct services in the audit log."""
    return ops.distinct_services(_audit(spark, folder))


def audit_action_counts(spark: SparkSession, folder: str, service: str = ops.CATALOG_SERVICE) -> DataFrame:
    """Events per action of one service, largest first."""
    return ops.action_counts(_audit(spark, folder), service)


def audit_table_access(spark: SparkSession, folder: str) -> DataFrame:
    """Table-read events of the catalog service."""
    return ops.table_access(_audit(spark, folder))


def audit_permission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Account-level permission changes in the catalog service."""
    return ops.permission_changes(_audit(spark, folder))


def audit_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Account-level catalog creations, deletions and updates."""
    return ops.catalog_changes(_audit(spark, folder))


def audit_locations_created(spark: SparkSession, folder: str) -> DataFrame:
    """External locations created, with their request details."""
    return ops.locations_created(_audit(spark, folder))


def audit_locations_read(spark: SparkSession, folder: str) -> DataFrame:
    """Reads of external locations, one row per event."""
    return ops.locations_read(_audit(spark, folder))


def external_location_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Reads, failures, users and time span per external location."""
    return ops.location_usage(_audit(spark, folder))


def audit_group_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Groups removed at account or workspace level."""
    return ops.group_removals(_audit(spark, folder))


def audit_owner_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Metastore updates that assign a new owner, earliest first."""
    return ops.owner_changes(_audit(spark, folder))


def audit_failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Failed requests and failure rate per day, service and action."""
    return ops.failed_requests(_audit(spark, folder))


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per day and workspace."""
    return ops.active_users(_audit(spark, folder))


def active_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact daily and monthly active users per workspace and account."""
    return ops.active_user_counts(_audit(spark, folder))


def active_user_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based daily and monthly active users."""
    return ops.active_user_counts_approx(_audit(spark, folder))


def table_access_review(spark: SparkSession, folder: str) -> DataFrame:
    """Who holds which privilege on which table, who granted it, and whether it was used."""
    return ops.table_grants(_audit(spark, folder))


_REST_PERMS = """event_id, version, event_date, workspace_id, account_id, source_ip_address,
       user_agent, session_id, user_identity, service_name, request_id, response, audit_level"""

AUDIT_SERVICES_SQL = "SELECT DISTINCT service_name FROM audit_events"

AUDIT_ACTION_COUNTS_SQL = """
SELECT count(*) AS action_count, action_name
FROM audit_events WHERE service_name = 'unityCatalog'
GROUP BY action_name ORDER BY action_count DESC, action_name
"""

AUDIT_TABLE_ACCESS_SQL = """
SELECT * FROM audit_events
WHERE service_name = 'unityCatalog' AND action_name = 'getTable'
ORDER BY event_time, event_id
"""

AUDIT_PERMISSION_CHANGES_SQL = f"""
SELECT event_time, action_name, user_identity.email AS requester, request_params, {_REST_PERMS}
FROM audit_events
WHERE service_name = 'unityCatalog' AND audit_level = 'ACCOUNT_LEVEL'
  AND action_name IN ('updatePermissions', 'updateSharePermissions')
ORDER BY action_name, event_time, event_id
"""

AUDIT_CATALOG_CHANGES_SQL = f"""
SELECT event_time, action_name, user_identity.email AS requester, request_params, {_REST_PERMS}
FROM audit_events
WHERE service_name = 'unityCatalog' AND audit_level = 'ACCOUNT_LEVEL'
  AND action_name IN ('createCatalog', 'deleteCatalog', 'updateCatalog')
ORDER BY action_name, event_time, event_id
"""

AUDIT_LOCATIONS_CREATED_SQL = """
SELECT event_time, event_date, strftime(event_date, '%Y-%m') AS year_month,
       user_identity.email AS user_email, service_name, action_name, request_id,
       request_params['name'] AS external_location_name,
       request_params['skip_validation'] AS skip_validation,
       request_params['credential_name'] AS credential_name,
       request_params['url'] AS url,
       request_params['workspace_id'] AS workspace_id,
       request_params['metastore_id'] AS metastore_id,
       response.status_code AS status_code
FROM audit_events WHERE action_name = 'createExternalLocation'
"""

AUDIT_LOCATIONS_READ_SQL = """
SELECT event_time, event_date, strftime(event_date, '%Y-%m') AS year_month,
       user_identity.email AS user_email, service_name, action_name, request_id, request_params,
       request_params['name_arg'] AS external_location_name,
       request_params['workspace_id'] AS workspace_id,
       request_params['metastore_id'] AS metastore_id,
       response.status_code AS status_code
FROM audit_events WHERE action_name = 'getExternalLocation'
"""

EXTERNAL_LOCATION_USAGE_SQL = """
SELECT request_params['name_arg'] AS external_location_name,
       count(*) FILTER (WHERE response.status_code = 200) AS reads,
       count(*) FILTER (WHERE response.status_code IS DISTINCT FROM 200) AS failed_reads,
       count(DISTINCT user_identity.email) AS users,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM audit_events WHERE action_name = 'getExternalLocation'
GROUP BY 1
"""

AUDIT_GROUP_REMOVALS_SQL = """
SELECT event_time, action_name, user_identity.email AS requester,
       request_params['targetGroupId'] AS deleted_group_id,
       CASE audit_level WHEN 'ACCOUNT_LEVEL' THEN 'deleted from account console'
                        WHEN 'WORKSPACE_LEVEL' THEN 'deleted from workspace' END AS scenario,
       event_id, version, event_date, workspace_id, account_id, source_ip_address, user_agent,
       session_id, user_identity, service_name, request_id, request_params, response, audit_level
FROM audit_events
WHERE service_name = 'accounts' AND action_name = 'removeGroup'
  AND audit_level IN ('ACCOUNT_LEVEL', 'WORKSPACE_LEVEL')
ORDER BY audit_level, event_time, event_id
"""

AUDIT_OWNER_CHANGES_SQL = """
SELECT event_time, action_name, user_identity.email AS requester,
       request_params['owner'] AS new_metastore_owner_admin,
       event_id, version, event_date, workspace_id, account_id, source_ip_address, user_agent,
       session_id, user_identity, service_name, request_id, request_params, response, audit_level
FROM audit_events
WHERE service_name = 'unityCatalog' AND audit_level = 'ACCOUNT_LEVEL'
  AND action_name = 'updateMetastore' AND request_params['owner'] IS NOT NULL
ORDER BY event_time, event_id
"""

ACTIVE_USERS_SQL = """
SELECT DISTINCT event_date AS "Date", strftime(event_date, '%Y-%m') AS year_month,
       workspace_id, user_identity.email AS user_email
FROM audit_events
"""

ACTIVE_USER_COUNTS_SQL = """
WITH u AS (
  SELECT DISTINCT event_date, workspace_id, user_identity.email AS user_email
  FROM audit_events WHERE user_identity.email IS NOT NULL
)
SELECT 'day' AS grain, strftime(event_date, '%Y-%m-%d') AS period, workspace_id,
       count(DISTINCT user_email) AS active_users FROM u GROUP BY 2, 3
UNION ALL
SELECT 'day', strftime(event_date, '%Y-%m-%d'), 'ALL', count(DISTINCT user_email) FROM u GROUP BY 2
UNION ALL
SELECT 'month', strftime(event_date, '%Y-%m'), workspace_id, count(DISTINCT user_email) FROM u GROUP BY 2, 3
UNION ALL
SELECT 'month', strftime(event_date, '%Y-%m'), 'ALL', count(DISTINCT user_email) FROM u GROUP BY 2
"""

AUDIT_FAILED_REQUESTS_SQL = """
SELECT event_date, service_name, action_name, count(*) AS requests,
       count(*) FILTER (WHERE response.status_code <> 200) AS failed_requests,
       count(*) FILTER (WHERE response.status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE response.status_code >= 500) AS server_errors,
       count(*) FILTER (WHERE response.status_code <> 200) / count(*) AS failure_rate,
       count(DISTINCT CASE WHEN response.status_code <> 200 THEN user_identity.email END) AS failing_identities
FROM audit_events
GROUP BY ALL
HAVING count(*) FILTER (WHERE response.status_code <> 200) > 0
"""
