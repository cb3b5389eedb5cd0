"""Expected-result SQL (DuckDB dialect) stating what the packaged jobs return.

Each constant is a complete query over the workload's tables, referenced by
name, and is named for what it computes.  The keyed rules are written out
in SQL from first principles: HMAC-SHA-256 as two nested ``sha256`` calls
over the release key's pads, the digit tokenizer as a recursive CTE of ten
Feistel rounds.  The tests run each job and its SQL over the same tables and
compare the results as multisets.
"""

from __future__ import annotations

from masquerade.functions.keys import Pads, SecretKey
from masquerade.jobs.common import RELEASE_KEY

_KEY = SecretKey.coerce(RELEASE_KEY)
_DIGITS = "'[0-9]{2,24}'"


def _hmac_hex(expr: str, pads: Pads) -> str:
    inner = f"from_hex(sha256(from_hex('{pads.inner.hex()}') || encode({expr})))"
    return f"sha256(from_hex('{pads.outer.hex()}') || {inner})"


def _hash(expr: str) -> str:
    return f"to_base64(from_hex({_hmac_hex(expr, _KEY.hash_pads)}))"


def _prf(expr: str, pads: Pads) -> str:
    return f"('0x' || substr({_hmac_hex(expr, pads)}, 1, 15))::BIGINT"


def _offset(context: str, lo: int = -100, hi: int = -1) -> str:
    return f"({lo} + ({_prf(f'CAST({context} AS VARCHAR)', _KEY.date_pads)} % {hi - lo + 1}))"


def _shift_ts(col: str, context: str) -> str:
    return f"({col} + to_microseconds(CAST({_offset(context)} AS BIGINT) * 86400000000))"


def _floor_second(col: str) -> str:
    return f"({col} - to_microseconds(((epoch_us({col}) % 1000000) + 1000000) % 1000000))"


def _untokenizable(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT regexp_full_match({col}, {_DIGITS}))"


def _bands(col: str, edges, labels, sql_type: str, nan_check: bool) -> str:
    whens = " ".join(
        f"WHEN {col} >= CAST({e} AS {sql_type}) THEN CAST({label} AS {sql_type})"
        for e, label in reversed(list(zip(edges, labels[1:])))
    )
    guard = f"{col} IS NULL" + (f" OR lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan')" if nan_check else "")
    return f"CASE WHEN {guard} THEN NULL {whens} ELSE CAST({labels[0]} AS {sql_type}) END"


def _token_ctes(values_sql: str, key: SecretKey = _KEY, name: str = "tokens") -> str:
    """CTEs ``<name>_values`` and ``<name>(v, token)``: the digit token of each distinct value."""
    prf = _prf("CAST(n AS VARCHAR) || ':' || CAST(i AS VARCHAR) || ':' || CAST(b AS VARCHAR)", key.digits_pads)
    return f"""{name}_values AS (
    SELECT DISTINCT v FROM ({values_sql}) WHERE regexp_full_match(v, {_DIGITS})
), {name}_rounds(v, n, u, w, i, a, b) AS (
    SELECT v, length(v), length(v) // 2, length(v) - length(v) // 2, 0,
           CAST(substr(v, 1, length(v) // 2) AS BIGINT), CAST(substr(v, length(v) // 2 + 1) AS BIGINT)
    FROM {name}_values
    UNION ALL
    SELECT v, n, u, w, i + 1, b,
           (a + {prf}) % CAST(10 ** (CASE WHEN i % 2 = 0 THEN u ELSE w END) AS BIGINT)
    FROM {name}_rounds WHERE i < 10
), {name} AS (
    SELECT v, lpad(CAST(a AS VARCHAR), CAST(u AS INTEGER), '0') || lpad(CAST(b AS VARCHAR), CAST(w AS INTEGER), '0') AS token
    FROM {name}_rounds WHERE i = 10
)"""


# Age bands 1-5, height bands 1.0/2.0, balance bands of persons and customers.
_AGE = _bands("age", (18, 25, 30, 40), (1, 2, 3, 4, 5), "INTEGER", False)
_HEIGHT = _bands("height", (180,), (1.0, 2.0), "FLOAT", True)
_PERSON_BALANCE = _bands("balance", (0, 1000, 10000), (0.0, 1.0, 2.0, 3.0), "DOUBLE", True)
_CUSTOMER_BALANCE = _bands("c_acctbal", (0, 1000, 5000), (0.0, 1.0, 2.0, 3.0), "DOUBLE", True)
_CHARGE = _bands("charge", (0, 100, 500, 2000), (0.0, 1.0, 2.0, 3.0, 4.0), "DOUBLE", True)
_DURATION = _bands("duration_min", (60, 240, 1440), (1, 2, 3, 4), "INTEGER", False)
_LAT = _bands("lat", (-30, 0, 30), (-45.0, -15.0, 15.0, 45.0), "DOUBLE", True)
_LON = _bands("lon", (-90, 0, 90), (-135.0, -45.0, 45.0, 135.0), "DOUBLE", True)

PERSON_NAME_HASHES_SQL = f"SELECT person_id, {_hash('full_name')} AS full_name_hash FROM persons"

ORDER_CUSTOMER_PSEUDONYMS_SQL = (
    f"SELECT o_orderkey, {_hash('CAST(o_custkey AS VARCHAR)')} AS cust_pseudonym FROM orders"
)

PERSON_ACCOUNT_TOKENS_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM persons')}
SELECT p.person_id, t.token AS user_token FROM persons p LEFT JOIN tokens t ON p.user_id = t.v"""

VISIT_ACCOUNT_TOKENS_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM visits')}
SELECT x.visit_id, x.updated_at, t.token AS user_token FROM visits x LEFT JOIN tokens t ON x.user_id = t.v"""

SHIFTED_VISIT_DATES_SQL = f"""SELECT visit_id, person_id,
    CAST(visit_date + CAST({_offset('person_id')} AS INTEGER) AS DATE) AS visit_date_shifted FROM visits"""

SHIFTED_VISIT_TIMES_SQL = f"""SELECT visit_id, {_shift_ts('admitted_at', 'person_id')} AS admitted_shifted,
    {_shift_ts('discharged_at', 'person_id')} AS discharged_shifted FROM visits"""

AGE_BANDS_SQL = f"SELECT person_id, {_AGE} AS age_band FROM persons"
HEIGHT_BANDS_SQL = f"SELECT person_id, {_HEIGHT} AS height_band FROM persons"
BALANCE_BANDS_SQL = f"SELECT c_custkey, {_CUSTOMER_BALANCE} AS balance_band FROM customer"

EVENT_SECONDS_SQL = f"""SELECT event_id, source_partition, source_offset,
    {_floor_second('event_ts')} AS event_ts_second FROM activity"""
LOCAL_EVENT_SECONDS_SQL = f"SELECT event_id, {_floor_second('ts')} AS ts_second FROM events"

NATION_ROWS_SQL = "SELECT n_nationkey, n_name, n_regionkey FROM nation"
CUSTOMERS_NAME_HASHED_SQL = f"""SELECT c_custkey, {_hash('c_name')} AS c_name, c_nationkey, c_acctbal, c_mktsegment
FROM customer"""
CUSTOMERS_RELEASED_SQL = f"""SELECT c_custkey, {_hash('c_name')} AS c_name, c_nationkey,
    {_CUSTOMER_BALANCE} AS c_acctbal, c_mktsegment FROM customer"""
CUSTOMER_STATS_SQL = "SELECT 5 AS column_count, 4 AS partition_count, count(*) AS record_count FROM customer"
ORDERS_ROWS_SQL = "SELECT * FROM orders"

SEGMENT_BAND_ACCOUNTS_SQL = f"""SELECT c_mktsegment, {_CUSTOMER_BALANCE} AS balance_band, count(*) AS accounts,
    count(DISTINCT {_hash('c_name')}) AS distinct_pseudonyms
FROM customer GROUP BY 1, 2"""

CUSTOMER_FINGERPRINTS_SQL = """SELECT c_custkey, sha256('{' || concat_ws(',',
    CASE WHEN c_custkey IS NOT NULL THEN '"c_custkey":' || CAST(c_custkey AS VARCHAR) END,
    CASE WHEN c_mktsegment IS NOT NULL THEN '"c_mktsegment":' || CAST(to_json(c_mktsegment) AS VARCHAR) END,
    CASE WHEN c_name IS NOT NULL THEN '"c_name":' || CAST(to_json(c_name) AS VARCHAR) END,
    CASE WHEN c_nationkey IS NOT NULL THEN '"c_nationkey":' || CAST(c_nationkey AS VARCHAR) END) || '}') AS fingerprint
FROM customer"""

PERSONS_QUARANTINE_SQL = f"""SELECT person_id, 'user_id' AS column_name FROM persons
WHERE {_untokenizable('user_id')}"""

VISIT_COPIES_SQL = """SELECT visit_id, updated_at, count(*) AS copies FROM visits
GROUP BY visit_id, person_id, user_id, site_code, provider_id, admitted_at, discharged_at, visit_date,
    duration_min, charge, diagnosis_codes, notes, updated_at
HAVING count(*) >= 2"""

ACTIVITY_HASH_COLLISIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values,
    count(DISTINCT {_hash(c)}) AS distinct_hashes FROM activity"""
    for c in ("user_id", "device_id", "ip_address")
)

TOKEN_BIJECTION_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM persons')}
SELECT CAST(length(v) AS INTEGER) AS digits, count(DISTINCT v) AS distinct_inputs,
    count(DISTINCT token) AS distinct_tokens FROM tokens GROUP BY 1"""

PERSON_DATE_OFFSETS_SQL = f"""SELECT person_id, CAST(min(off) AS INTEGER) AS offset_days,
    count(DISTINCT off) AS distinct_offsets, count(*) AS visits
FROM (SELECT person_id, {_offset('person_id')} AS off FROM visits WHERE person_id IS NOT NULL)
GROUP BY person_id"""

_PERSONS_RELEASE_BODY = f"""SELECT p.person_id, t.token AS user_id, {_hash('full_name')} AS full_name,
    {_hash('email')} AS email, {_hash('phone')} AS phone, {_hash('national_id')} AS national_id,
    CAST(dob + CAST({_offset('p.person_id')} AS INTEGER) AS DATE) AS dob, {_floor_second('created')} AS created,
    active, {_AGE} AS age, {_HEIGHT} AS height, segment, {_PERSON_BALANCE} AS balance
FROM persons p LEFT JOIN tokens t ON p.user_id = t.v
WHERE NOT {_untokenizable('p.user_id')}"""

PERSONS_RELEASE_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM persons')}
{_PERSONS_RELEASE_BODY}"""

_VISITS_RELEASE_BODY = f"""SELECT x.visit_id, x.person_id, t.token AS user_id, site_code, provider_id,
    {_shift_ts('admitted_at', 'x.person_id')} AS admitted_at, {_shift_ts('discharged_at', 'x.person_id')} AS discharged_at,
    CAST(visit_date + CAST({_offset('x.person_id')} AS INTEGER) AS DATE) AS visit_date, {_DURATION} AS duration_min,
    {_CHARGE} AS charge, diagnosis_codes, {_hash('notes')} AS notes, {_floor_second('updated_at')} AS updated_at
FROM visits x LEFT JOIN tokens t ON x.user_id = t.v
WHERE NOT {_untokenizable('x.user_id')}"""

VISITS_RELEASE_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM visits')}
{_VISITS_RELEASE_BODY}"""

SITE_CHARGE_BANDS_SQL = f"""SELECT site_code, {_CHARGE} AS charge_band, count(*) AS rows,
    count(DISTINCT visit_id) AS visits
FROM visits WHERE NOT {_untokenizable('user_id')} GROUP BY 1, 2"""

MONTHLY_SITE_VISITS_SQL = f"""SELECT site_code,
    CAST(date_trunc('month', CAST(visit_date + CAST({_offset('person_id')} AS INTEGER) AS DATE)) AS DATE) AS month,
    count(DISTINCT visit_id) AS visits
FROM visits WHERE NOT {_untokenizable('user_id')} GROUP BY 1, 2"""

TOP_TOKENS_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM visits')},
per_token AS (
    SELECT t.token AS user_token, count(DISTINCT x.visit_id) AS visits
    FROM visits x JOIN tokens t ON x.user_id = t.v GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, user_token ASC) AS INTEGER) AS rank, user_token, visits
FROM per_token ORDER BY visits DESC, user_token ASC LIMIT 20"""

VISITS_JOIN_PERSONS_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM visits UNION ALL SELECT user_id FROM persons')}
SELECT x.visit_id, {_floor_second('x.updated_at')} AS updated_at, t.token AS user_token, p.person_id,
    {_AGE} AS age_band, {_HEIGHT} AS height_band
FROM visits x JOIN persons p ON x.user_id = p.user_id JOIN tokens t ON x.user_id = t.v"""

DAILY_ACTIVE_ACCOUNTS_SQL = f"""SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day,
    count(DISTINCT {_hash('user_id')}) AS active_pseudonyms, count(*) AS events
FROM activity GROUP BY 1"""

PERSON_CLASSES_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM persons')},
released AS ({_PERSONS_RELEASE_BODY})
SELECT age AS age_band, height AS height_band, segment, CAST(year(dob) AS INTEGER) AS dob_year,
    count(DISTINCT person_id) AS persons, count(DISTINCT person_id) < 5 AS below_k
FROM released GROUP BY 1, 2, 3, 4"""

ORDERS_JOIN_CUSTOMERS_SQL = f"""SELECT o.o_orderkey, {_hash('CAST(o.o_custkey AS VARCHAR)')} AS cust_pseudonym,
    {_hash('c.c_name')} AS c_name, c.c_mktsegment, {_shift_ts('o.o_orderdate', 'o.o_custkey')} AS o_orderdate,
    o.o_totalprice
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey"""

PERSONS_CACHED_STATS_SQL = f"""SELECT 13 AS column_count, 8 AS partition_count, count(*) AS record_count
FROM persons WHERE NOT {_untokenizable('user_id')}"""

RELEASE_COUNTS_SQL = f"""SELECT 'persons' AS table_name, count(*) AS rows_in,
    count(*) FILTER (WHERE {_untokenizable('user_id')}) AS rows_quarantined,
    count(*) FILTER (WHERE NOT {_untokenizable('user_id')}) AS rows_published FROM persons
UNION ALL SELECT 'visits', count(*), count(*) FILTER (WHERE {_untokenizable('user_id')}),
    count(*) FILTER (WHERE NOT {_untokenizable('user_id')}) FROM visits
UNION ALL SELECT 'activity', count(*), 0, count(*) FROM activity
UNION ALL SELECT 'typed_rows', count(*), 0, count(*) FROM typed_rows"""

TYPED_ROWS_STRING_HASHED_SQL = f"""SELECT row_id, boolean_datum, date_datum, decimal_datum, double_datum, integer_datum,
    long_datum, {_hash('string_datum')} AS string_datum, time_datum, timestamp_datum, binary_datum, int_list, pair,
    ref_code FROM typed_rows"""

TYPED_ROWS_RELEASE_SQL = f"""SELECT row_id, boolean_datum,
    CAST(date_datum + CAST({_offset('ref_code', -30, 30)} AS INTEGER) AS DATE) AS date_datum, decimal_datum,
    double_datum, {_bands('integer_datum', (0,), (0, 1), 'INTEGER', False)} AS integer_datum, long_datum,
    {_hash('string_datum')} AS string_datum, time_datum, {_floor_second('timestamp_datum')} AS timestamp_datum,
    binary_datum, int_list, pair, ref_code FROM typed_rows"""

_ACTIVITY_RELEASE_BODY = f"""SELECT event_id, {_floor_second('event_ts')} AS event_ts,
    {_floor_second('ingest_ts')} AS ingest_ts, source_partition, source_offset, {_hash('user_id')} AS user_id,
    {_hash('device_id')} AS device_id, {_hash('ip_address')} AS ip_address, event_type, {_LAT} AS lat,
    {_LON} AS lon, payload FROM activity"""
ACTIVITY_RELEASE_SQL = _ACTIVITY_RELEASE_BODY

ACCOUNT_EVENT_COUNTS_SQL = f"""SELECT {_hash('user_id')} AS user_pseudonym, event_type, count(*) AS events
FROM activity GROUP BY 1, 2"""

HOURLY_ACTIVE_ACCOUNTS_SQL = f"""WITH released AS ({_ACTIVITY_RELEASE_BODY}),
hours AS (SELECT to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS window_start, user_id FROM released)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT user_id) AS active_pseudonyms,
    count(*) AS events FROM hours GROUP BY 1"""

EVENTS_RELEASE_SQL = f"""SELECT event_id, {_floor_second('ts')} AS ts,
    {_hash('CAST(user_id AS VARCHAR)')} AS user_pseudonym, event_type, value, props FROM events"""

CUSTOMERS_UPPER_NAMES_SQL = "SELECT c_custkey, upper(c_name) AS c_name, c_nationkey, c_acctbal, c_mktsegment FROM customer"

PERSONS_CONTACT_CLEANUP_SQL = """SELECT person_id, user_id, full_name, lower(trim(email)) AS email,
    regexp_replace(phone, '[^0-9]', '', 'g') AS phone, national_id, dob, created, active, age, height, segment, balance
FROM persons"""

ACTIVITY_EVENT_TYPES_CLEANED_SQL = """SELECT event_id, event_ts, ingest_ts, source_partition, source_offset, user_id,
    device_id, ip_address, lower(trim(event_type)) AS event_type, lat, lon, payload FROM activity"""

TOKEN_COLOCATION_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM visits')}
SELECT t.token AS user_token, CAST(1 AS INTEGER) AS partition_count, count(*) AS row_count
FROM visits x LEFT JOIN tokens t ON x.user_id = t.v
WHERE NOT {_untokenizable('x.user_id')}
GROUP BY 1"""

PRIVATE_COLUMNS_UNPROTECTED_SQL = """WITH released AS (
    SELECT * FROM (VALUES ('persons'), ('visits'), ('activity'), ('typed_rows')) AS r(table_name)
), cols AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN (SELECT table_name FROM released)
), rules AS (
    SELECT DISTINCT template_name, column_name FROM templates WHERE enabled
)
SELECT t.tag_id, t.table_name, t.column_name, t.security_level,
    CASE WHEN c.column_name IS NULL THEN 'no_column' ELSE 'no_rule' END AS status
FROM column_tags t
LEFT JOIN cols c ON c.table_name = t.table_name AND c.column_name = t.column_name
LEFT JOIN rules r ON r.template_name = t.table_name || '_release' AND r.column_name = t.column_name
WHERE t.private AND t.table_name IN (SELECT table_name FROM released)
  AND (c.column_name IS NULL OR r.column_name IS NULL)"""

STREAM_BATCH_DIFFERENCES_SQL = """SELECT event_id, event_ts, ingest_ts, source_partition, source_offset, user_id, device_id,
    ip_address, event_type, lat, lon, payload, 'stream' AS side FROM activity WHERE false"""


def _nan(col: str) -> str:
    return f"(lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan'))"


# Violations of each enabled release rule, per rule kind: untokenizable text, NaN before bucketing,
# a value whose shift context is missing; hashing and flooring take every value.
RULE_VIOLATIONS_SQL = f"""WITH counted(template_name, column_name, rule, violations) AS (
    SELECT 'persons_release', 'user_id', 'tokenize_digits', count(*) FILTER (WHERE {_untokenizable('user_id')}) FROM persons
    UNION ALL SELECT 'persons_release', 'dob', 'shift_date', count(*) FILTER (WHERE dob IS NOT NULL AND person_id IS NULL) FROM persons
    UNION ALL SELECT 'persons_release', 'height', 'bucketize', count(*) FILTER (WHERE {_nan('height')}) FROM persons
    UNION ALL SELECT 'persons_release', 'balance', 'bucketize', count(*) FILTER (WHERE {_nan('balance')}) FROM persons
    UNION ALL SELECT 'persons_release', 'age', 'bucketize', 0
    UNION ALL SELECT 'visits_release', 'user_id', 'tokenize_digits', count(*) FILTER (WHERE {_untokenizable('user_id')}) FROM visits
    UNION ALL SELECT 'visits_release', 'admitted_at', 'shift_date', count(*) FILTER (WHERE admitted_at IS NOT NULL AND person_id IS NULL) FROM visits
    UNION ALL SELECT 'visits_release', 'discharged_at', 'shift_date', count(*) FILTER (WHERE discharged_at IS NOT NULL AND person_id IS NULL) FROM visits
    UNION ALL SELECT 'visits_release', 'visit_date', 'shift_date', count(*) FILTER (WHERE visit_date IS NOT NULL AND person_id IS NULL) FROM visits
    UNION ALL SELECT 'visits_release', 'charge', 'bucketize', count(*) FILTER (WHERE {_nan('charge')}) FROM visits
    UNION ALL SELECT 'visits_release', 'duration_min', 'bucketize', 0
    UNION ALL SELECT 'activity_release', 'lat', 'bucketize', count(*) FILTER (WHERE {_nan('lat')}) FROM activity
    UNION ALL SELECT 'activity_release', 'lon', 'bucketize', count(*) FILTER (WHERE {_nan('lon')}) FROM activity
    UNION ALL SELECT 'typed_rows_release', 'date_datum', 'shift_date', count(*) FILTER (WHERE date_datum IS NOT NULL AND ref_code IS NULL) FROM typed_rows
    UNION ALL SELECT 'typed_rows_release', 'integer_datum', 'bucketize', 0
), every_rule AS (
    SELECT DISTINCT template_name, column_name, rule FROM templates
    WHERE enabled AND template_name IN ('persons_release', 'visits_release', 'activity_release', 'typed_rows_release')
)
SELECT e.template_name, e.column_name, e.rule, CAST(coalesce(c.violations, 0) AS BIGINT) AS violations
FROM every_rule e LEFT JOIN counted c USING (template_name, column_name, rule)"""


_INT_RANGES = {"TINYINT": 7, "SMALLINT": 15, "INTEGER": 31, "BIGINT": 63}
_LABEL_MISFIT = " OR ".join(
    [
        f"(data_type = '{t}' AND list_bool_or(list_transform(labels, lambda x: x <> floor(x) OR x < -(2.0 ** {b}) "
        f"OR x > 2.0 ** {b} - 1)))"
        for t, b in _INT_RANGES.items()
    ]
    + ["(data_type = 'FLOAT' AND list_bool_or(list_transform(labels, lambda x: CAST(CAST(x AS FLOAT) AS DOUBLE) <> x)))"]
)

# Every error of every enabled rule of the checked templates against its table's columns.
TEMPLATE_ERRORS_SQL = f"""WITH targets(template_name, table_name) AS (
    VALUES ('persons_legacy', 'persons'), ('persons_release', 'persons'), ('visits_release', 'visits'),
           ('activity_release', 'activity'), ('typed_rows_release', 'typed_rows')
), cols AS (
    SELECT table_name, column_name, data_type FROM information_schema.columns
    WHERE table_name IN ('persons', 'visits', 'activity', 'typed_rows')
), r AS (
    SELECT t.template_name, t.column_name, t.rule, t.context_column, t.lo, t.hi, t.edges, t.labels, c.data_type,
        count(*) OVER (PARTITION BY t.template_name, t.column_name) AS rules_on_column,
        t.context_column IN (SELECT k.column_name FROM cols k WHERE k.table_name = g.table_name) AS context_exists
    FROM templates t JOIN targets g ON g.template_name = t.template_name
    LEFT JOIN cols c ON c.table_name = g.table_name AND c.column_name = t.column_name
    WHERE t.enabled
), ok AS (
    SELECT * FROM r WHERE data_type IS NOT NULL
        AND rule IN ('keyed_hash', 'tokenize_digits', 'shift_date', 'bucketize', 'truncate_seconds')
), errors AS (
    SELECT template_name, column_name, 'missing_column' AS error FROM r WHERE data_type IS NULL
    UNION ALL SELECT template_name, column_name, 'unknown_rule' FROM r WHERE data_type IS NOT NULL
        AND rule NOT IN ('keyed_hash', 'tokenize_digits', 'shift_date', 'bucketize', 'truncate_seconds')
    UNION ALL SELECT template_name, column_name, 'duplicate_column' FROM ok WHERE rules_on_column > 1
    UNION ALL SELECT template_name, column_name, 'bad_type' FROM ok WHERE NOT CASE rule
        WHEN 'keyed_hash' THEN data_type = 'VARCHAR'
        WHEN 'tokenize_digits' THEN data_type = 'VARCHAR'
        WHEN 'shift_date' THEN data_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE')
        WHEN 'truncate_seconds' THEN data_type IN ('TIMESTAMP', 'TIMESTAMP WITH TIME ZONE')
        ELSE data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') OR data_type LIKE 'DECIMAL%' END
    UNION ALL SELECT template_name, column_name, 'missing_context' FROM ok
        WHERE rule = 'shift_date' AND (context_column IS NULL OR NOT context_exists)
    UNION ALL SELECT template_name, column_name, 'bad_range' FROM ok
        WHERE rule = 'shift_date' AND (lo IS NULL OR hi IS NULL OR lo > hi)
    UNION ALL SELECT template_name, column_name, 'bad_edges' FROM ok WHERE rule = 'bucketize' AND (
        edges IS NULL OR labels IS NULL OR len(labels) <> len(edges) + 1
        OR list_sort(edges) <> edges OR len(list_distinct(edges)) <> len(edges))
    UNION ALL SELECT template_name, column_name, 'label_out_of_range' FROM ok
        WHERE rule = 'bucketize' AND labels IS NOT NULL AND ({_LABEL_MISFIT})
)
SELECT DISTINCT template_name, column_name, error FROM errors"""


_OTHER_KEY = SecretKey.coerce("deid-other-key")
_PADDED_CUSTKEY = "(CASE WHEN length(CAST(c_custkey AS VARCHAR)) >= 9 THEN CAST(c_custkey AS VARCHAR) ELSE lpad(CAST(c_custkey AS VARCHAR), 9, '0') END)"


def _other_hash(expr: str) -> str:
    return f"to_base64(from_hex({_hmac_hex(expr, _OTHER_KEY.hash_pads)}))"


# Rows whose released value differs between the release key and a second key, per customer column.
KEY_SENSITIVITY_SQL = f"""WITH RECURSIVE {_token_ctes(f"SELECT {_PADDED_CUSTKEY} AS v FROM customer")},
{_token_ctes(f"SELECT {_PADDED_CUSTKEY} AS v FROM customer", _OTHER_KEY, "other_tokens")},
pairs AS (
    SELECT t.token AS first_token, o.token AS second_token,
        {_hash('c.c_name')} AS first_name, {_other_hash('c.c_name')} AS second_name
    FROM customer c
    LEFT JOIN tokens t ON t.v = {_PADDED_CUSTKEY.replace('c_custkey', 'c.c_custkey')}
    LEFT JOIN other_tokens o ON o.v = {_PADDED_CUSTKEY.replace('c_custkey', 'c.c_custkey')}
)
SELECT 'c_custkey' AS column_name, count(*) FILTER (WHERE first_token IS DISTINCT FROM second_token) AS changed FROM pairs
UNION ALL SELECT 'c_name', count(*) FILTER (WHERE first_name IS DISTINCT FROM second_name) FROM pairs
UNION ALL SELECT 'c_nationkey', 0 UNION ALL SELECT 'c_acctbal', 0 UNION ALL SELECT 'c_mktsegment', 0"""

# Spark type names of the typed_rows columns, from the column types DuckDB reports.
_SPARK_TYPE = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
    WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'FLOAT' THEN 'float'
    WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BLOB' THEN 'binary' WHEN 'INTEGER[]' THEN 'array<int>'
    WHEN 'STRUCT(code VARCHAR, weight DOUBLE)' THEN 'struct<code:string,weight:double>'
    ELSE lower(data_type) END"""

# Output columns of the typed_rows release with the tag metadata they carry.
TYPED_ROWS_METADATA_SQL = f"""WITH tags AS (
    SELECT column_name, arg_min(private, tag_id) AS private, arg_min(security_level, tag_id) AS security_level
    FROM column_tags WHERE table_name = 'typed_rows' GROUP BY column_name
)
SELECT c.column_name, {_SPARK_TYPE} AS data_type, t.private, CAST(t.security_level AS INTEGER) AS security_level
FROM information_schema.columns c LEFT JOIN tags t ON t.column_name = c.column_name
WHERE c.table_name = 'typed_rows'"""

# With the whole table read in one micro-batch, no event is late; windows closed by the final
# watermark (latest second-floored event time minus two hours) are written.
HOURLY_COUNTS_ONE_BATCH_SQL = f"""WITH released AS (SELECT {_floor_second('event_ts')} AS event_ts FROM activity),
hours AS (SELECT to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS window_start FROM released),
mark AS (SELECT max(event_ts) - INTERVAL 2 HOUR AS watermark FROM released)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS events
FROM hours, mark WHERE window_start + INTERVAL 1 HOUR <= watermark GROUP BY window_start"""

VISITS_QUARANTINE_SQL = f"""SELECT visit_id, 'user_id' AS column_name FROM visits
WHERE {_untokenizable('user_id')}"""

PERSON_BALANCE_DIVERSITY_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM persons')},
released AS ({_PERSONS_RELEASE_BODY})
SELECT age AS age_band, height AS height_band, segment, CAST(year(dob) AS INTEGER) AS dob_year,
    count(DISTINCT person_id) AS persons, count(DISTINCT balance) AS balance_bands,
    count(DISTINCT balance) <= 1 AS single_band
FROM released GROUP BY 1, 2, 3, 4"""

SHIFT_OFFSET_HISTOGRAM_SQL = f"""SELECT CAST({_offset('person_id')} AS INTEGER) AS offset_days, count(*) AS persons
FROM (SELECT DISTINCT person_id FROM persons WHERE person_id IS NOT NULL) GROUP BY 1"""

VISIT_CLASSES_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM visits')},
released AS ({_VISITS_RELEASE_BODY})
SELECT site_code, CAST(date_trunc('month', visit_date) AS DATE) AS month, charge AS charge_band,
    duration_min AS stay_band,
    count(DISTINCT coalesce(user_id, 'visit:' || CAST(visit_id AS VARCHAR))) AS patients, count(*) AS rows,
    count(DISTINCT coalesce(user_id, 'visit:' || CAST(visit_id AS VARCHAR))) < 5 AS below_k
FROM released GROUP BY 1, 2, 3, 4"""

# Every released person compared with every registered one.
PERSONS_LINKAGE_SQL = f"""WITH register AS (
    SELECT DISTINCT person_id, dob, {_AGE} AS age, {_HEIGHT} AS height, segment,
        CAST(dob + CAST({_offset('person_id')} AS INTEGER) AS DATE) AS shifted, {_untokenizable('user_id')} AS held_back
    FROM persons
)
SELECT r.person_id, count(*) AS candidates, count(*) = 1 AS reidentified
FROM register r JOIN register p ON r.age IS NOT DISTINCT FROM p.age AND r.height IS NOT DISTINCT FROM p.height
    AND r.segment IS NOT DISTINCT FROM p.segment
    AND (p.dob - r.shifted BETWEEN 1 AND 100 OR (p.dob IS NULL AND r.shifted IS NULL))
WHERE NOT r.held_back GROUP BY r.person_id"""


def _safe_levels(name: str, keys: str, person: str, periods: tuple[str, ...], varied: str | None = None) -> str:
    """CTEs that move the rows of CTE ``name`` on from level to level until their group is safe."""
    group = f"OVER (PARTITION BY {keys}, period)"
    safe = f"count(DISTINCT {person}) {group} >= 5" + (f" AND count(DISTINCT {varied}) {group} >= 2" if varied else "")
    ctes, source = [], name
    for level, period in enumerate(periods):
        ctes.append(f"{name}_at{level} AS (SELECT *, CAST({period} AS DATE) AS period FROM {source})")
        ctes.append(f"{name}_{level} AS (SELECT *, {safe} AS safe FROM {name}_at{level})")
        ctes.append(f"{name}_left{level} AS (SELECT * EXCLUDE (period, safe) FROM {name}_{level} WHERE NOT safe)")
        source = f"{name}_left{level}"
    return ", ".join(ctes)


def _levels_of(name: str, record: str) -> str:
    safe = [f"SELECT '{name}' AS table_name, {record} AS record_id, {k} AS level, period FROM {name}_rows_{k} WHERE safe" for k in range(3)]
    return " UNION ALL ".join([*safe, f"SELECT '{name}', {record}, 3, NULL FROM {name}_rows_left2"])


SAFE_LEVELS_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM persons UNION ALL SELECT user_id FROM visits')},
persons_rows AS ({_PERSONS_RELEASE_BODY}), visits_rows AS ({_VISITS_RELEASE_BODY}),
{_safe_levels('persons_rows', 'age, height, segment', 'person_id',
    ("date_trunc('year', dob)", "make_date(year(dob) // 10 * 10, 1, 1)", "NULL"), 'balance')},
{_safe_levels('visits_rows', 'site_code, charge, duration_min', "coalesce(user_id, 'visit:' || CAST(visit_id AS VARCHAR))",
    ("date_trunc('month', visit_date)", "date_trunc('year', visit_date)", "NULL"))}
{_levels_of('persons', 'person_id')} UNION ALL {_levels_of('visits', 'visit_id')}"""

# The numbers come from the raw visits here, and their tokens are computed forwards.
PATIENTS_BY_TOKEN_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM visits WHERE charge >= 2000 AND NOT isnan(charge)')}
SELECT DISTINCT t.token AS user_token, t.v AS user_id, p.person_id FROM tokens t LEFT JOIN persons p ON p.user_id = t.v"""

VISITS_LATER_RELEASE_SQL = f"""WITH RECURSIVE {_token_ctes('SELECT user_id AS v FROM visits_later')}
{_VISITS_RELEASE_BODY.replace('FROM visits x', 'FROM visits_later x')}"""

_SECOND_KEY_BODY = _ACTIVITY_RELEASE_BODY
for _column in ("user_id", "device_id", "ip_address"):
    _SECOND_KEY_BODY = _SECOND_KEY_BODY.replace(_hash(_column), _other_hash(_column))
ACTIVITY_BY_KEY_VERSION_SQL = f"""{_ACTIVITY_RELEASE_BODY.replace('payload', 'payload, 1 AS key_version')}
WHERE activity.ingest_ts < TIMESTAMPTZ '2022-01-01 00:00:00+00'
UNION ALL {_SECOND_KEY_BODY.replace('payload', 'payload, 2 AS key_version')}
WHERE activity.ingest_ts >= TIMESTAMPTZ '2022-01-01 00:00:00+00'"""

_LATEST_VISITS = """
latest AS (
  SELECT *, CASE WHEN person_id IS NULL OR person_id = 999000001 THEN 'visit:' || visit_id ELSE '' || person_id END AS patient
  FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY updated_at DESC) = 1
)"""

# Visits by site and month before noise, of each patient the first eight.
CAPPED_VISIT_COUNTS_SQL = f"""
WITH {_LATEST_VISITS}, capped AS (
  SELECT site_code, date_trunc('month', visit_date)::DATE AS month FROM latest WHERE year(visit_date) BETWEEN 2018 AND 2025
  QUALIFY row_number() OVER (PARTITION BY patient ORDER BY visit_id) <= 8
), months AS (SELECT unnest(range(DATE '2018-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT s.site_code, m.month, count(c.month) AS visits
FROM (SELECT DISTINCT site_code FROM visits) s CROSS JOIN months m LEFT JOIN capped c ON c.site_code = s.site_code AND c.month = m.month
GROUP BY ALL
"""

# Visits and charges by site and year with all totals, before any row is hidden.
CHARGES_WITH_TOTALS_SQL = f"""
WITH {_LATEST_VISITS}
SELECT site_code, year(visit_date)::INT AS year, count(DISTINCT patient) < 5 AS few, count(*) AS visits,
  coalesce(sum(charge) FILTER (isfinite(charge)), 0) AS charge
FROM latest GROUP BY CUBE (site_code, year(visit_date))
"""

# The last event of a visit's account up to its admission.
LAST_EVENT_BEFORE_ADMISSION_SQL = f"""
WITH {_LATEST_VISITS}, known AS (SELECT * FROM activity WHERE user_id <> '0000000000')
SELECT v.visit_id, v.admitted_at, e.event_id, e.event_ts, e.event_type
FROM latest v LEFT JOIN known e ON e.user_id = v.user_id AND e.event_ts <= v.admitted_at
QUALIFY row_number() OVER (
  PARTITION BY v.visit_id ORDER BY e.event_ts DESC NULLS LAST, e.event_id DESC, e.source_partition DESC, e.source_offset DESC) = 1
"""

# Stays at a site together with an infectious patient, by comparing all pairs.
SHARED_STAYS_SQL = f"""
WITH {_LATEST_VISITS}, stays AS (
  SELECT *, coalesce(discharged_at, updated_at) AS left_at,
    len(list_filter(diagnosis_codes, lambda code: starts_with(code, 'J'))) > 0 AS infectious
  FROM latest WHERE admitted_at <= coalesce(discharged_at, updated_at)
)
SELECT s.visit_id, s.person_id, count(*) AS sources, min(greatest(s.admitted_at, i.admitted_at)) AS contact_from
FROM stays s JOIN stays i ON i.infectious AND i.site_code = s.site_code AND i.patient <> s.patient
  AND i.admitted_at <= s.left_at AND i.left_at >= s.admitted_at
GROUP BY s.visit_id, s.person_id
"""

# Sessions of devices over the whole event table.
DEVICE_SESSIONS_SQL = f"""
WITH released AS ({_ACTIVITY_RELEASE_BODY}), marked AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER device > INTERVAL 30 MINUTES, true) AS opens
  FROM released WHERE device_id IS NOT NULL WINDOW device AS (PARTITION BY device_id ORDER BY event_ts, event_id)
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT device_id AS device_pseudonym, min(event_ts) AS session_start, max(event_ts) AS session_end, count(DISTINCT event_id) AS events
FROM numbered GROUP BY device_id, session
"""

_BYTE = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_PRIVATE_KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": r"(^|[^0-9])(555-[0-9]{4}-[0-9]{4}|\(555\) [0-9]{4} [0-9]{4}|\+99 555[0-9]{8})($|[^0-9])",
    "national_id": r"(^|[^0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}($|[^0-9])",
    "ipv4": rf"(^|[^0-9]){_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}($|[^0-9])",
}
_TEXT_COLUMNS = {
    "persons": ["user_id", "full_name", "email", "phone", "national_id", "segment"],
    "visits": ["user_id", "site_code", "notes"],
    "activity": ["user_id", "device_id", "ip_address", "event_type", "payload"],
    "typed_rows": ["string_datum", "time_datum", "ref_code"],
}
# Text columns by the kind of private content found in them.
PRIVATE_CONTENT_SQL = "WITH found AS (" + " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{kind}' AS kind, count(*) AS rows_found
FROM {t} WHERE regexp_matches({c}, '{pattern}')"""
    for t, columns in _TEXT_COLUMNS.items()
    for c in columns
    for kind, pattern in _PRIVATE_KINDS.items()
) + """)
SELECT *, EXISTS (FROM column_tags g WHERE g.private AND g.table_name = f.table_name AND g.column_name = f.column_name) AS tagged,
  EXISTS (FROM templates r WHERE r.enabled AND r.template_name = f.table_name || '_release' AND r.column_name = f.column_name) AS ruled
FROM found f WHERE rows_found > 0
"""

# Released rows about people who closed their account, by release.
CLOSED_ACCOUNTS_SQL = f"""
WITH owners AS (
  SELECT user_id, min(person_id) AS person_id FROM persons WHERE user_id IS NOT NULL GROUP BY 1 HAVING min(person_id) = max(person_id)
), closed AS (
  SELECT DISTINCT p.person_id, o.user_id FROM persons p LEFT JOIN owners o USING (person_id) WHERE NOT p.active AND p.person_id <> 999000001
), p AS (SELECT person_id, count(*) AS n FROM persons WHERE NOT {_untokenizable('user_id')} GROUP BY 1),
v AS (
  SELECT c.person_id, count(*) AS n FROM closed c JOIN visits r
    ON r.person_id = c.person_id OR (r.person_id IS NULL AND r.user_id = c.user_id)
  WHERE NOT {_untokenizable('r.user_id')} GROUP BY 1
), a AS (SELECT c.person_id, count(*) AS n FROM closed c JOIN activity USING (user_id) GROUP BY 1)
SELECT person_id, coalesce(p.n, 0) AS persons_rows, coalesce(v.n, 0) AS visits_rows, coalesce(a.n, 0) AS activity_rows
FROM closed LEFT JOIN p USING (person_id) LEFT JOIN v USING (person_id) LEFT JOIN a USING (person_id)
"""
