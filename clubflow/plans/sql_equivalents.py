"""The referral queries restated in DuckDB SQL over the raw tables.

The tests run these against an independent engine and compare multisets of
rows with the Spark plans. They read the raw tables as views named after the
tables. Typing rules are spelled out as SQL expressions by the small helpers
below, so each constant is a single self-contained SELECT.
"""

from __future__ import annotations

_TS_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
_OFFSET_END = r".*(Z|[+-][0-9]{2}:[0-9]{2})"


def _trim(s: str) -> str:
    return rf"regexp_replace({s}, '^\s+|\s+$', '', 'g')"


def _nz(s: str) -> str:
    return f"NULLIF({s}, '')"


def _int(s: str, t: str = "INTEGER") -> str:
    x = _trim(s)
    return (
        rf"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\.[0-9]*)?') "
        rf"THEN TRY_CAST(regexp_extract({x}, '^[+-]?[0-9]+') AS {t}) END"
    )


def _leading_int(s: str) -> str:
    x = _trim(s)
    return (
        rf"CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+') "
        rf"THEN TRY_CAST(regexp_extract({x}, '^[+-]?[0-9]+') AS INTEGER) END"
    )


def _bool(s: str) -> str:
    x = f"lower({_trim(s)})"
    return f"CASE WHEN {x} = 'true' THEN TRUE WHEN {x} = 'false' THEN FALSE END"


def _ts(s: str) -> str:
    """TS rule: a naive TIMESTAMP holding the UTC wall clock."""
    return (
        f"CASE WHEN regexp_full_match({s}, '{_TS_SHAPE}') THEN "
        f"CASE WHEN regexp_full_match({s}, '{_OFFSET_END}') "
        f"THEN timezone('UTC', TRY_CAST({s} AS TIMESTAMPTZ)) "
        f"ELSE TRY_CAST({s} AS TIMESTAMP) END END"
    )


_ZONES = "(SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' OR name IN ('UTC', 'GMT'))"


def _local(ts: str, zone: str) -> str:
    return f"CASE WHEN {zone} IN {_ZONES} THEN timezone({zone}, timezone('UTC', {ts})) END"


def _title(s: str) -> str:
    return (
        f"CASE WHEN {s} IS NOT NULL THEN array_to_string(list_transform("
        f"string_split(lower({s}), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END"
    )


def present_of(name: str) -> str:
    """The value itself, or NULL where it is blank or the word ``null``."""
    return f"CASE WHEN lower({_trim(name)}) NOT IN ('', 'null') THEN {name} END"


instant_of, title_of = _ts, _title


CLEAN_USER_REFERRALS_SQL = f"""
SELECT {_ts('referral_at')} AS referral_at, {_nz('referral_id')} AS referral_id,
       {_nz('referee_id')} AS referee_id, {_nz('referee_name')} AS referee_name,
       {_nz('referee_phone')} AS referee_phone,
       {_int('referral_reward_id')} AS referral_reward_id,
       {_nz('referral_source')} AS referral_source, {_nz('referrer_id')} AS referrer_id,
       {_nz('transaction_id')} AS transaction_id, {_ts('updated_at')} AS updated_at,
       {_int('user_referral_status_id')} AS user_referral_status_id
FROM user_referrals
"""

CLEAN_REFERRAL_LOGS_SQL = f"""
SELECT CAST(id AS BIGINT) AS referral_log_id, {_nz('user_referral_id')} AS user_referral_id,
       {_nz('source_transaction_id')} AS source_transaction_id,
       {_ts('created_at')} AS reward_granted_at,
       {_bool('is_reward_granted')} AS is_reward_granted
FROM user_referral_logs
"""

CLEAN_USER_LOGS_SQL = f"""
SELECT CAST(id AS BIGINT) AS user_log_id, {_nz('user_id')} AS user_id, {_nz('name')} AS name,
       {_nz('phone_number')} AS phone_number, {_nz('homeclub')} AS homeclub,
       {_nz('timezone_homeclub')} AS timezone_homeclub,
       {_local(_ts('membership_expired_date'), _nz('timezone_homeclub'))} AS membership_expired_date,
       {_bool('is_deleted')} AS is_deleted
FROM user_logs
"""

CLEAN_LEAD_LOGS_SQL = f"""
SELECT CAST(id AS BIGINT) AS lead_log_id, {_nz('lead_id')} AS lead_id,
       {_nz('source_category')} AS lead_source_category,
       {_local(_ts('created_at'), _nz('timezone_location'))} AS lead_created_at,
       {_nz('preferred_location')} AS preferred_location,
       {_nz('timezone_location')} AS timezone_location, {_nz('current_status')} AS lead_status
FROM lead_logs
"""

LEAD_INSTANTS_SQL = f"""
SELECT id AS lead_log_id, lead_id, {_nz('current_status')} AS lead_status, {_ts('created_at')} AS created
FROM lead_logs
"""

CLEAN_PAID_TRANSACTIONS_SQL = f"""
SELECT {_nz('transaction_id')} AS transaction_id, {_nz('transaction_status')} AS transaction_status,
       {_local(_ts('transaction_at'), _nz('timezone_transaction'))} AS transaction_at,
       {_nz('transaction_location')} AS transaction_location,
       {_nz('timezone_transaction')} AS timezone_transaction,
       {_nz('transaction_type')} AS transaction_type,
       {_ts('transaction_at')} AS transaction_at_utc
FROM paid_transactions
"""

CLEAN_REFERRAL_STATUSES_SQL = f"""
SELECT {_int('id')} AS status_id, {_nz('description')} AS status_description,
       {_ts('created_at')} AS status_created_at
FROM user_referral_statuses
"""

CLEAN_REFERRAL_REWARDS_SQL = f"""
SELECT {_int('id')} AS reward_id, {_int('reward_value')} AS reward_value,
       {_ts('created_at')} AS reward_created_at, {_int('reward_type')} AS reward_type
FROM referral_rewards
"""

_LEADING_REWARDS_SQL = f"""
SELECT {_int('id')} AS reward_id, {_leading_int('reward_value')} AS reward_value,
       {_ts('created_at')} AS reward_created_at, {_int('reward_type')} AS reward_type
FROM referral_rewards
"""

LATEST_REFERRAL_LOG_SQL = f"""
SELECT * FROM ({CLEAN_REFERRAL_LOGS_SQL}) l
QUALIFY row_number() OVER (PARTITION BY user_referral_id
                           ORDER BY reward_granted_at DESC NULLS LAST, referral_log_id DESC) = 1
"""

LATEST_LEAD_SQL = f"""
SELECT * FROM ({CLEAN_LEAD_LOGS_SQL}) l
QUALIFY row_number() OVER (PARTITION BY lead_id
                           ORDER BY lead_created_at DESC NULLS LAST, lead_log_id DESC) = 1
"""

LATEST_MEMBERSHIP_SQL = f"""
SELECT * FROM ({CLEAN_USER_LOGS_SQL}) u
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY membership_expired_date DESC NULLS LAST, user_log_id DESC) = 1
"""


def _enriched_sql(rewards_sql: str, fallback_zone: str | None) -> str:
    zone = "m.timezone_homeclub"
    if fallback_zone is not None:
        zone = f"CASE WHEN {zone} IN {_ZONES} THEN {zone} ELSE '{fallback_zone}' END"
    cat = (
        "CASE WHEN r.referral_source = 'User Sign Up' THEN 'Online' "
        "WHEN r.referral_source = 'Draft Transaction' THEN 'Offline' "
        "WHEN r.referral_source = 'Lead' THEN ld.lead_source_category END"
    )
    return f"""
SELECT r.referral_id, {_local('r.referral_at', zone)} AS referral_at, r.referee_id,
       {_title('r.referee_name')} AS referee_name, r.referee_phone, r.referral_reward_id,
       {_title('r.referral_source')} AS referral_source, r.referrer_id, r.transaction_id,
       {_local('r.updated_at', zone)} AS updated_at, r.user_referral_status_id,
       g.referral_log_id, g.user_referral_id, g.source_transaction_id,
       {_local('g.reward_granted_at', zone)} AS reward_granted_at, g.is_reward_granted,
       s.status_id, {_title('s.status_description')} AS status_description,
       {_local('s.status_created_at', zone)} AS status_created_at,
       w.reward_id, w.reward_value, {_local('w.reward_created_at', zone)} AS reward_created_at,
       w.reward_type,
       {_title('p.transaction_status')} AS transaction_status, p.transaction_at,
       {_title('p.transaction_location')} AS transaction_location, p.timezone_transaction,
       {_title('p.transaction_type')} AS transaction_type,
       ld.lead_log_id, ld.lead_id, ld.lead_source_category, ld.lead_created_at,
       ld.preferred_location, ld.timezone_location, ld.lead_status,
       m.user_log_id, m.user_id, m.name, m.phone_number, m.homeclub, m.timezone_homeclub,
       m.membership_expired_date, m.is_deleted,
       {_title(cat)} AS referral_source_category,
       r.referral_at AS referral_at_utc, p.transaction_at_utc
FROM ({CLEAN_USER_REFERRALS_SQL}) r
LEFT JOIN ({LATEST_REFERRAL_LOG_SQL}) g ON r.referral_id = g.user_referral_id
LEFT JOIN ({CLEAN_REFERRAL_STATUSES_SQL}) s ON r.user_referral_status_id = s.status_id
LEFT JOIN ({rewards_sql}) w ON r.referral_reward_id = w.reward_id
LEFT JOIN ({CLEAN_PAID_TRANSACTIONS_SQL}) p ON r.transaction_id = p.transaction_id
LEFT JOIN ({LATEST_LEAD_SQL}) ld ON r.referral_source = 'Lead' AND r.referee_id = ld.lead_id
LEFT JOIN ({LATEST_MEMBERSHIP_SQL}) m ON r.referrer_id = m.user_id
"""


ENRICHED_WITH_INSTANTS_SQL = _enriched_sql(CLEAN_REFERRAL_REWARDS_SQL, None)

ENRICH_REFERRALS_SQL = f"""
SELECT * EXCLUDE (referral_at_utc, transaction_at_utc) FROM ({ENRICHED_WITH_INSTANTS_SQL}) e
"""

AS_OF = "TIMESTAMP '2025-07-01 00:00:00'"


def _rules_sql(enriched_sql: str, pay: str, ref: str) -> str:
    same = f"(month({pay}) = month({ref}) AND year({pay}) = year({ref}))"
    return f"""
SELECT e.*,
  (reward_value > 0 AND status_description = 'Berhasil' AND transaction_id IS NOT NULL
   AND transaction_status = 'Paid' AND transaction_type = 'New' AND {pay} > {ref}
   AND {same} AND membership_expired_date > {AS_OF} AND is_deleted = FALSE
   AND is_reward_granted = TRUE) AS valid_rewarded,
  (status_description IN ('Menunggu', 'Tidak Berhasil') AND reward_value IS NULL) AS valid_unrewarded,
  (reward_value > 0 AND status_description <> 'Berhasil') AS reward_without_success,
  (reward_value > 0 AND transaction_id IS NULL) AS reward_without_transaction,
  (reward_value IS NULL AND transaction_id IS NOT NULL AND transaction_status = 'Paid'
   AND {pay} > {ref}) AS paid_without_reward,
  (status_description = 'Berhasil' AND (reward_value IS NULL OR reward_value = 0)) AS success_without_reward,
  ({pay} < {ref}) AS payment_before_referral
FROM ({enriched_sql}) e
"""


def _verdict_sql(rules_sql: str) -> str:
    inv = " OR ".join(
        f"coalesce({n}, FALSE)"
        for n in (
            "reward_without_success", "reward_without_transaction", "paid_without_reward",
            "success_without_reward", "payment_before_referral",
        )
    )
    val = "coalesce(valid_rewarded, FALSE) OR coalesce(valid_unrewarded, FALSE)"
    return f"""
SELECT v.*, CASE WHEN {inv} THEN FALSE WHEN {val} THEN TRUE ELSE FALSE END AS is_business_logic_valid
FROM ({rules_sql}) v
"""


VALIDATED_SQL = _verdict_sql(
    _rules_sql(ENRICHED_WITH_INSTANTS_SQL, "transaction_at", "referral_at")
)
VALIDATED_CORRECTED_SQL = _verdict_sql(
    _rules_sql(
        _enriched_sql(_LEADING_REWARDS_SQL, "Asia/Jakarta"), "transaction_at_utc", "referral_at_utc"
    )
)

_REPORT_SELECT = """
SELECT referral_log_id AS referral_details_id, referral_id, referral_source,
       referral_source_category, referral_at, referrer_id, name AS referrer_name,
       phone_number AS referrer_phone_number, homeclub AS referrer_homeclub, referee_id,
       referee_name, referee_phone, status_description AS referral_status,
       CAST(date_diff('day', CAST(referral_at AS DATE), CAST(reward_granted_at AS DATE)) AS INTEGER)
         AS num_reward_days,
       transaction_id, transaction_status, transaction_at, transaction_location,
       transaction_type, updated_at, reward_granted_at, is_business_logic_valid
"""

REFERRAL_REPORT_SQL = f"{_REPORT_SELECT} FROM ({VALIDATED_SQL}) x"
REFERRAL_REPORT_CORRECTED_SQL = f"{_REPORT_SELECT} FROM ({VALIDATED_CORRECTED_SQL}) x"

RULE_VERDICT_SQL = f"""
SELECT referral_id, valid_rewarded, valid_unrewarded, reward_without_success,
       reward_without_transaction, paid_without_reward, success_without_reward,
       payment_before_referral, is_business_logic_valid
FROM ({VALIDATED_SQL}) x
"""


def single_rule_sql(name: str) -> str:
    """One rule's value per enriched row."""
    return f"SELECT referral_id, {name} FROM ({VALIDATED_SQL}) x"


RULE_FIRING_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS rule_name, count_if({n}) AS true_rows, count_if(NOT {n}) AS false_rows, "
    f"count_if({n} IS NULL) AS null_rows FROM ({RULE_VERDICT_SQL}) x"
    for n in (
        "valid_rewarded", "valid_unrewarded", "reward_without_success",
        "reward_without_transaction", "paid_without_reward", "success_without_reward",
        "payment_before_referral", "is_business_logic_valid",
    )
)

REFERRER_VERDICT_COUNTS_SQL = f"""
SELECT referrer_id, count(*) AS report_rows, count_if(is_business_logic_valid) AS valid_rows,
       count_if(NOT is_business_logic_valid) AS invalid_rows
FROM ({REFERRAL_REPORT_SQL}) x GROUP BY referrer_id
"""

REFERRAL_MONTHLY_OUTCOMES_SQL = f"""
SELECT referrer_homeclub, strftime(referral_at, '%Y-%m') AS referral_month,
       count(*) AS report_rows, count_if(is_business_logic_valid) AS valid_rows,
       count_if(NOT is_business_logic_valid) AS invalid_rows
FROM ({REFERRAL_REPORT_SQL}) x GROUP BY ALL
"""

JOIN_LATEST_LOG_SQL = f"""
SELECT r.referral_id, g.referral_log_id, g.source_transaction_id, g.reward_granted_at,
       g.is_reward_granted
FROM ({CLEAN_USER_REFERRALS_SQL}) r
LEFT JOIN ({LATEST_REFERRAL_LOG_SQL}) g ON r.referral_id = g.user_referral_id
"""

JOIN_STATUS_SQL = f"""
SELECT r.referral_id, r.user_referral_status_id, s.status_id, s.status_description,
       s.status_created_at
FROM ({CLEAN_USER_REFERRALS_SQL}) r
LEFT JOIN ({CLEAN_REFERRAL_STATUSES_SQL}) s ON r.user_referral_status_id = s.status_id
"""

JOIN_REWARD_SQL = f"""
SELECT r.referral_id, r.referral_reward_id, w.reward_id, w.reward_value, w.reward_created_at,
       w.reward_type
FROM ({CLEAN_USER_REFERRALS_SQL}) r
LEFT JOIN ({CLEAN_REFERRAL_REWARDS_SQL}) w ON r.referral_reward_id = w.reward_id
"""

JOIN_TRANSACTION_SQL = f"""
SELECT r.referral_id, r.transaction_id, p.transaction_status, p.transaction_at,
       p.transaction_location, p.timezone_transaction, p.transaction_type
FROM ({CLEAN_USER_REFERRALS_SQL}) r
LEFT JOIN ({CLEAN_PAID_TRANSACTIONS_SQL}) p ON r.transaction_id = p.transaction_id
"""

JOIN_LEAD_GUARDED_SQL = f"""
SELECT r.referral_id, r.referral_source, r.referee_id, l.*
FROM ({CLEAN_USER_REFERRALS_SQL}) r
LEFT JOIN ({LATEST_LEAD_SQL}) l ON r.referral_source = 'Lead' AND r.referee_id = l.lead_id
"""

JOIN_REFERRER_SQL = f"""
SELECT r.referral_id, r.referrer_id, m.user_log_id, m.name, m.phone_number, m.homeclub,
       m.timezone_homeclub, m.membership_expired_date, m.is_deleted
FROM ({CLEAN_USER_REFERRALS_SQL}) r
LEFT JOIN ({LATEST_MEMBERSHIP_SQL}) m ON r.referrer_id = m.user_id
"""

MEMBERSHIP_ACTIVE_SQL = f"""
SELECT user_id, membership_expired_date, membership_expired_date > {AS_OF} AS is_active
FROM ({LATEST_MEMBERSHIP_SQL}) m
"""

TITLE_CASE_SQL = f"""
SELECT {_nz('referral_id')} AS referral_id, {_title(_nz('referee_name'))} AS referee_name,
       {_title(_nz('referral_source'))} AS referral_source
FROM user_referrals
"""

SOURCE_CATEGORY_SQL = f"""
SELECT referral_id, referral_source,
       {_title("CASE WHEN referral_source = 'User Sign Up' THEN 'Online' WHEN referral_source = 'Draft Transaction' THEN 'Offline' WHEN referral_source = 'Lead' THEN lead_source_category END")}
         AS referral_source_category
FROM ({JOIN_LEAD_GUARDED_SQL}) j
"""

LOCALIZE_JOINED_ZONE_SQL = f"""
SELECT r.referral_id,
       {_local('r.referral_at', 'm.timezone_homeclub')} AS referral_at,
       {_local('r.updated_at', 'm.timezone_homeclub')} AS updated_at,
       {_local('g.reward_granted_at', 'm.timezone_homeclub')} AS reward_granted_at,
       {_local('s.status_created_at', 'm.timezone_homeclub')} AS status_created_at,
       {_local('w.reward_created_at', 'm.timezone_homeclub')} AS reward_created_at
FROM ({CLEAN_USER_REFERRALS_SQL}) r
LEFT JOIN ({LATEST_REFERRAL_LOG_SQL}) g ON r.referral_id = g.user_referral_id
LEFT JOIN ({CLEAN_REFERRAL_STATUSES_SQL}) s ON r.user_referral_status_id = s.status_id
LEFT JOIN ({CLEAN_REFERRAL_REWARDS_SQL}) w ON r.referral_reward_id = w.reward_id
LEFT JOIN ({LATEST_MEMBERSHIP_SQL}) m ON r.referrer_id = m.user_id
"""

SAME_CALENDAR_MONTH_SQL = f"""
SELECT r.referral_id, r.transaction_id,
       {_local('r.referral_at', 'm.timezone_homeclub')} AS referral_at, p.transaction_at,
       (month(p.transaction_at) = month({_local('r.referral_at', 'm.timezone_homeclub')})
        AND year(p.transaction_at) = year({_local('r.referral_at', 'm.timezone_homeclub')})) AS same_month
FROM ({CLEAN_USER_REFERRALS_SQL}) r
LEFT JOIN ({LATEST_MEMBERSHIP_SQL}) m ON r.referrer_id = m.user_id
LEFT JOIN ({CLEAN_PAID_TRANSACTIONS_SQL}) p ON r.transaction_id = p.transaction_id
"""

REWARD_DAYS_SQL = f"""
SELECT referral_id, referral_at, reward_granted_at,
       CAST(date_diff('day', CAST(referral_at AS DATE), CAST(reward_granted_at AS DATE)) AS INTEGER)
         AS num_reward_days
FROM (
  SELECT r.referral_id,
         {_local('r.referral_at', 'm.timezone_homeclub')} AS referral_at,
         {_local('g.reward_granted_at', 'm.timezone_homeclub')} AS reward_granted_at
  FROM ({CLEAN_USER_REFERRALS_SQL}) r
  LEFT JOIN ({LATEST_REFERRAL_LOG_SQL}) g ON r.referral_id = g.user_referral_id
  LEFT JOIN ({LATEST_MEMBERSHIP_SQL}) m ON r.referrer_id = m.user_id
) x
"""

CLEAN_PAID_TRANSACTIONS_PUBLIC_SQL = (
    f"SELECT * EXCLUDE (transaction_at_utc) FROM ({CLEAN_PAID_TRANSACTIONS_SQL}) p"
)


# ---- data-quality checks ---------------------------------------------------------------

UNMATCHED_TRANSACTIONS_SQL = """
SELECT referral_id, transaction_id FROM user_referrals r
WHERE transaction_id IS NOT NULL AND transaction_id <> '' AND transaction_id <> 'null'
  AND NOT EXISTS (SELECT 1 FROM paid_transactions p WHERE p.transaction_id = r.transaction_id)
"""

ORPHAN_REFERRAL_LOGS_SQL = f"""
SELECT user_referral_id, count(*) AS log_rows,
       count_if(coalesce({_bool('is_reward_granted')}, FALSE)) AS granted_rows,
       max({_ts('created_at')}) AS latest_log_at
FROM user_referral_logs l
WHERE NOT EXISTS (SELECT 1 FROM user_referrals r WHERE r.referral_id = l.user_referral_id)
GROUP BY user_referral_id
"""


def _duplicates(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, c.k AS key_value, c.rc AS row_count, d.dr AS distinct_rows
FROM (SELECT {key} AS k, count(*) AS rc FROM {table} WHERE {key} IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1) c
JOIN (SELECT {key} AS k, count(*) AS dr
      FROM (SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL) u GROUP BY 1) d ON c.k = d.k
"""


LOOKUP_KEY_DUPLICATES_SQL = " UNION ALL ".join(
    _duplicates(t, k)
    for t, k in (
        ("paid_transactions", "transaction_id"),
        ("user_referral_statuses", "id"),
        ("referral_rewards", "id"),
    )
)

SUCCESSFUL_REFERRALS_WITHOUT_REWARD_SQL = f"""
SELECT r.referral_id, r.referral_reward_id, w.reward_value
FROM ({CLEAN_USER_REFERRALS_SQL}) r
LEFT JOIN ({CLEAN_REFERRAL_STATUSES_SQL}) s ON r.user_referral_status_id = s.status_id
LEFT JOIN ({CLEAN_REFERRAL_REWARDS_SQL}) w ON r.referral_reward_id = w.reward_id
WHERE s.status_description = 'Berhasil' AND (w.reward_value IS NULL OR w.reward_value = 0)
"""

PARSE_REWARD_VALUE_SQL = f"""
SELECT {_int('id')} AS reward_id, reward_value, {_leading_int('reward_value')} AS reward_days
FROM referral_rewards
"""


def _raw_missing(c: str) -> str:
    t = _trim(c)
    return f"({c} IS NULL OR {t} = '' OR lower({t}) = 'null')"


def _passes(c: str, rule: str) -> str:
    if rule == "ts":
        return f"({_ts(c)}) IS NOT NULL"
    if rule == "int":
        return f"({_int(c)}) IS NOT NULL"
    if rule == "bool":
        return f"({_bool(c)}) IS NOT NULL"
    return f"coalesce({c} IN {_ZONES}, FALSE)"


_CHECKED = (
    ("user_referrals", "referral_at", "ts"), ("user_referrals", "updated_at", "ts"),
    ("user_referrals", "referral_reward_id", "int"),
    ("user_referrals", "user_referral_status_id", "int"),
    ("user_referral_logs", "created_at", "ts"), ("user_referral_logs", "is_reward_granted", "bool"),
    ("user_logs", "membership_expired_date", "ts"), ("user_logs", "is_deleted", "bool"),
    ("user_logs", "timezone_homeclub", "zone"), ("lead_logs", "created_at", "ts"),
    ("lead_logs", "timezone_location", "zone"), ("paid_transactions", "transaction_at", "ts"),
    ("paid_transactions", "timezone_transaction", "zone"),
    ("user_referral_statuses", "id", "int"), ("user_referral_statuses", "created_at", "ts"),
    ("referral_rewards", "id", "int"), ("referral_rewards", "reward_value", "int"),
    ("referral_rewards", "created_at", "ts"), ("referral_rewards", "reward_type", "int"),
)

CAST_FAILURE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS checked_rows, "
    f"count_if({_raw_missing(c)}) AS missing_rows, "
    f"count_if(NOT {_raw_missing(c)} AND NOT {_passes(c, r)}) AS failed_rows FROM {t}"
    for t, c, r in _CHECKED
)

# ---- profiling -------------------------------------------------------------------------

_MISSING = "('', 'null', 'NULL', 'NaN', 'nan', 'N/A', 'n/a', 'NA', 'None', '<NA>', '#N/A')"
_NUMERIC = ("id", "referral_reward_id", "user_referral_status_id", "reward_value", "reward_type")
_INSTANTS = ("created_at", "referral_at", "updated_at", "membership_expired_date", "transaction_at")
_FLAGS = ("is_reward_granted", "is_deleted")

# Raw layouts: (column, stored as bigint?) per table.
_RAW_LAYOUT = {
    "lead_logs": ("id*", "lead_id", "source_category", "created_at", "preferred_location",
                  "timezone_location", "current_status"),
    "user_referrals": ("referral_at", "referral_id", "referee_id", "referee_name", "referee_phone",
                       "referral_reward_id", "referral_source", "referrer_id", "transaction_id",
                       "updated_at", "user_referral_status_id"),
    "user_referral_logs": ("id*", "user_referral_id", "source_transaction_id", "created_at",
                           "is_reward_granted"),
    "user_logs": ("id*", "user_id", "name", "phone_number", "homeclub", "timezone_homeclub",
                  "membership_expired_date", "is_deleted"),
    "user_referral_statuses": ("id", "description", "created_at"),
    "referral_rewards": ("id", "reward_value", "created_at", "reward_type"),
    "paid_transactions": ("transaction_id", "transaction_status", "transaction_at",
                          "transaction_location", "timezone_transaction", "transaction_type"),
}


def _missing_null(c: str) -> str:
    return f"CASE WHEN {c} IN {_MISSING} THEN NULL ELSE {c} END"


def _num(c: str) -> str:
    x = _trim(c)
    return (
        rf"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\.0*)?') "
        rf"THEN TRY_CAST(regexp_extract({x}, '^[+-]?[0-9]+') AS BIGINT) END"
    )


def _conformed(col: str) -> tuple[str, str]:
    """(expression, profile type) of one raw column under the profiling spec."""
    if col.endswith("*"):
        return col[:-1], "bigint"
    m = _missing_null(col)
    if col in _NUMERIC:
        return _num(m), "bigint"
    if col in _INSTANTS:
        return _ts(m), "timestamp"
    if col in _FLAGS:
        return _bool(m), "boolean"
    return m, "string"


def conformed_table_sql(table: str) -> str:
    """A raw table typed by the profiling spec."""
    cols = ", ".join(f"{_conformed(c)[0]} AS {c.rstrip('*')}" for c in _RAW_LAYOUT[table])
    return f"SELECT {cols} FROM {table}"


def conformed_columns(table: str) -> list[tuple[str, str]]:
    """Names and profile types of a table's columns."""
    return [(c.rstrip("*"), _conformed(c)[1]) for c in _RAW_LAYOUT[table]]


CONFORM_TYPES_SQL = conformed_table_sql("user_logs")

COERCE_NUMERIC_SQL = f"""
SELECT referral_id, {_conformed('referral_reward_id')[0]} AS referral_reward_id,
       {_conformed('user_referral_status_id')[0]} AS user_referral_status_id
FROM user_referrals
"""

COERCE_DATETIME_SQL = f"""
SELECT id, {_conformed('membership_expired_date')[0]} AS membership_expired_date FROM user_logs
"""


def _profile_column(table: str, col: str) -> str:
    name = col.rstrip("*")
    kind = _conformed(col)[1]
    lo = "NULL" if kind == "string" else f"CAST(min({name}) AS VARCHAR)"
    hi = "NULL" if kind == "string" else f"CAST(max({name}) AS VARCHAR)"
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{kind}' AS data_type, "
        f"count(*) AS total_rows, count(*) - count({name}) AS null_count, "
        f"count(DISTINCT {name}) AS distinct_count, {lo} AS min_value, {hi} AS max_value "
        f"FROM ({conformed_table_sql(table)}) t"
    )


PROFILE_REPORT_SQL = " UNION ALL ".join(
    _profile_column(t, c) for t, cols in _RAW_LAYOUT.items() for c in cols
)

_EXPECTED_COLUMNS = ", ".join(
    f"('{t}', '{c.rstrip('*')}', '{'bigint' if c.endswith('*') else 'string'}')"
    for t, cols in _RAW_LAYOUT.items()
    for c in cols
)

RAW_SCHEMA_CHECK_SQL = f"""
WITH expected(table_name, column_name, expected_type) AS (VALUES {_EXPECTED_COLUMNS}),
actual AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns
  WHERE table_name IN (SELECT DISTINCT table_name FROM expected)
)
SELECT coalesce(e.table_name, a.table_name) AS table_name,
       coalesce(e.column_name, a.column_name) AS column_name,
       e.column_name IS NOT NULL AS expected, a.column_name IS NOT NULL AS present,
       a.actual_type,
       CASE WHEN e.column_name IS NOT NULL AND a.column_name IS NOT NULL
            THEN a.actual_type = e.expected_type END AS type_ok
FROM expected e FULL OUTER JOIN actual a
  ON e.table_name = a.table_name AND e.column_name = a.column_name
"""

# ---- referral rings --------------------------------------------------------------------

REFERRAL_RINGS_SQL = """
WITH RECURSIVE
members AS (SELECT DISTINCT user_id FROM user_logs WHERE user_id IS NOT NULL),
links AS (
  SELECT DISTINCT least(referrer_id, referee_id) AS a, greatest(referrer_id, referee_id) AS b
  FROM user_referrals
  WHERE referrer_id <> referee_id
    AND referrer_id IN (SELECT user_id FROM members)
    AND referee_id IN (SELECT user_id FROM members)
),
adj AS (SELECT a AS x, b AS y FROM links UNION SELECT b AS x, a AS y FROM links),
reach(node, label) AS (
  SELECT x, x FROM adj
  UNION
  SELECT adj.y, reach.label FROM reach JOIN adj ON reach.node = adj.x
),
comp AS (SELECT node, min(label) AS ring_id FROM reach GROUP BY node)
SELECT node AS member_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size FROM comp
"""

REFERRAL_SOURCE_MONTHLY_OUTCOMES_SQL = f"""
SELECT referral_source_category, strftime(referral_at, '%Y-%m') AS referral_month,
       count(*) AS report_rows, count_if(is_business_logic_valid) AS valid_rows,
       count_if(NOT is_business_logic_valid) AS invalid_rows
FROM ({REFERRAL_REPORT_SQL}) x GROUP BY ALL
"""

# ---- single operators ------------------------------------------------------------------

CAST_INT_LENIENT_SQL = f"""
SELECT referral_id, referral_reward_id, user_referral_status_id FROM ({CLEAN_USER_REFERRALS_SQL}) r
"""

CAST_BOOLEAN_SQL = f"""
SELECT 'user_referral_logs' AS table_name, referral_log_id AS row_id, is_reward_granted AS flag
FROM ({CLEAN_REFERRAL_LOGS_SQL}) l
UNION ALL
SELECT 'user_logs' AS table_name, user_log_id AS row_id, is_deleted AS flag FROM ({CLEAN_USER_LOGS_SQL}) u
"""

PARSE_TIMESTAMP_SQL = f"""
SELECT referral_id, referral_at, updated_at FROM ({CLEAN_USER_REFERRALS_SQL}) r
"""

LOCALIZE_OWN_ZONE_SQL = f"""
SELECT 'lead_logs' AS table_name, CAST(lead_log_id AS VARCHAR) AS row_key,
       timezone_location AS zone, lead_created_at AS local_time FROM ({CLEAN_LEAD_LOGS_SQL}) a
UNION ALL
SELECT 'user_logs', CAST(user_log_id AS VARCHAR), timezone_homeclub, membership_expired_date
FROM ({CLEAN_USER_LOGS_SQL}) b
UNION ALL
SELECT 'paid_transactions', transaction_id, timezone_transaction, transaction_at
FROM ({CLEAN_PAID_TRANSACTIONS_SQL}) c
"""

PROFILE_TABLE_SQL = " UNION ALL ".join(
    _profile_column("user_referrals", c) for c in _RAW_LAYOUT["user_referrals"]
)

MEMBER_VERSION_REGRESSIONS_SQL = f"""
SELECT * FROM (
  SELECT user_id, lag(user_log_id) OVER w AS previous_log_id, user_log_id,
         lag(membership_expired_date) OVER w AS previous_expiry, membership_expired_date
  FROM ({CLEAN_USER_LOGS_SQL}) u
  WINDOW w AS (PARTITION BY user_id ORDER BY user_log_id)
) x WHERE membership_expired_date < previous_expiry
"""

REFERRER_PAYMENT_ZONE_MISMATCH_SQL = f"""
SELECT referral_id, transaction_id, timezone_homeclub, timezone_transaction, referral_at,
       transaction_at
FROM ({ENRICH_REFERRALS_SQL}) e
WHERE timezone_transaction IS NOT NULL AND timezone_homeclub IS NOT NULL
  AND timezone_transaction <> timezone_homeclub
"""
