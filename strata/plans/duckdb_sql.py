"""The results of several claim views stated in DuckDB SQL, over the
stored tables registered as views under their names.

Tests run each text in DuckDB and compare it with the Spark query of the
same name.  Timestamps are returned as UTC wall-clock values.
"""

from __future__ import annotations

# Latest version per claim, with the same tie-breaks as the Spark job.
_LATEST = """
latest AS (
  SELECT * FROM {bronze}
  QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY received_at DESC NULLS LAST, claim_amount DESC NULLS LAST,
             status ASC NULLS LAST, member_id ASC NULLS LAST, payer_id ASC NULLS LAST,
             provider_npi ASC NULLS LAST, claim_type ASC NULLS LAST, service_date ASC NULLS LAST,
             diagnosis_codes ASC NULLS LAST, procedure_codes ASC NULLS LAST,
             place_of_service ASC NULLS LAST, enqueued_at ASC NULLS LAST, _ingested_at ASC NULLS LAST) = 1
)"""

_REASONS = """list_filter([
    CASE WHEN claim_id IS NULL THEN 'null:claim_id' END,
    CASE WHEN member_id IS NULL THEN 'null:member_id' END,
    CASE WHEN payer_id IS NULL THEN 'null:payer_id' END,
    CASE WHEN claim_amount IS NULL THEN 'null:claim_amount' END,
    CASE WHEN service_date IS NULL THEN 'null:service_date' END,
    CASE WHEN status IS NULL THEN 'null:status' END,
    CASE WHEN claim_amount <= 0 THEN 'invalid:claim_amount_not_positive' END,
    CASE WHEN claim_amount > 10000000 THEN 'suspect:claim_amount_exceeds_10M' END], lambda x: x IS NOT NULL)"""

_CATEGORY = """CASE WHEN upper(trim({c}, ' ')) IN ('MEDICAL', 'PHARMACY', 'DENTAL', 'VISION', 'BEHAVIORAL')
       THEN upper(trim({c}, ' ')) ELSE 'OTHER' END"""

# Refined latest versions: category, UTC calendar and failure reasons.
_CANDIDATES = _LATEST + """,
candidates AS (
  SELECT claim_id, member_id, payer_id, provider_npi,
         """ + _CATEGORY.format(c="claim_type") + """ AS claim_type,
         claim_amount, service_date, received_at, status,
         CAST(service_date AT TIME ZONE 'UTC' AS DATE) AS service_date_dt,
         CAST(date_trunc('month', service_date AT TIME ZONE 'UTC') AS TIMESTAMP) AS claim_month,
         """ + _REASONS + """ AS _failure_reasons
  FROM latest
),
valid AS (SELECT * FROM candidates WHERE len(_failure_reasons) = 0)"""


def _with(body: str, bronze: str = "claim_events") -> str:
    return "WITH " + _CANDIDATES.format(bronze=bronze) + "\n" + body


NORMALIZE_CLAIM_TYPE = """
SELECT raw_claim_type, """ + _CATEGORY.format(c="raw_claim_type") + """ AS claim_type, row_count
FROM (SELECT claim_type AS raw_claim_type, count(*) AS row_count FROM claim_events GROUP BY claim_type) AS t
"""

DERIVE_SERVICE_CALENDAR = """
SELECT claim_id, service_date AT TIME ZONE 'UTC' AS service_date,
       CAST(service_date AT TIME ZONE 'UTC' AS DATE) AS service_date_dt,
       CAST(date_trunc('month', service_date AT TIME ZONE 'UTC') AS TIMESTAMP) AS claim_month
FROM claim_events
"""

CLAIM_FAILURE_REASONS = """
SELECT claim_id, received_at AT TIME ZONE 'UTC' AS received_at, claim_amount,
       """ + _REASONS + """ AS _failure_reasons,
       len(""" + _REASONS + """) = 0 AS is_valid
FROM claim_events
"""

LATEST_CLAIM_VERSION = "WITH " + _LATEST.format(bronze="claim_events") + """
SELECT claim_id, member_id, payer_id, provider_npi, claim_type, claim_amount,
       service_date AT TIME ZONE 'UTC' AS service_date, received_at AT TIME ZONE 'UTC' AS received_at,
       diagnosis_codes, procedure_codes, status, enqueued_at AT TIME ZONE 'UTC' AS enqueued_at,
       _ingested_at AT TIME ZONE 'UTC' AS _ingested_at, _source, place_of_service
FROM latest
"""

PAYER_DAILY_DENIAL_RATE = _with("""
SELECT payer_id, claim_type, service_date_dt, claim_month,
       count(claim_id) AS claim_count, sum(claim_amount) AS total_claim_amount,
       count(*) FILTER (WHERE status = 'denied') AS denied_count,
       CASE WHEN count(claim_id) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE status = 'denied')) / count(claim_id) END AS denial_rate
FROM valid GROUP BY payer_id, claim_type, service_date_dt, claim_month
""")

# Stored rows against incoming latest valid versions.
_CLASSIFIED = """,
stored AS (
  SELECT claim_id, received_at,
         CAST(claim_month AT TIME ZONE 'UTC' AS TIMESTAMP) AS claim_month, claim_type
  FROM claim_current
),
classified AS (
  SELECT coalesce(v.claim_id, s.claim_id) AS claim_id,
         CASE WHEN s.claim_id IS NULL THEN 'insert'
              WHEN v.claim_id IS NULL THEN 'keep'
              WHEN v.received_at > s.received_at OR (s.received_at IS NULL AND v.received_at IS NOT NULL)
                THEN 'update'
              ELSE 'stale' END AS action,
         s.claim_month AS old_claim_month, s.claim_type AS old_claim_type,
         v.claim_month AS in_month, v.claim_type AS in_type
  FROM valid AS v FULL OUTER JOIN stored AS s ON v.claim_id = s.claim_id
)"""

UPSERT_CHANGE_CLASSIFICATION = "WITH " + (_CANDIDATES + _CLASSIFIED).format(bronze="claim_events") + """
SELECT claim_id, action, old_claim_month, old_claim_type,
       CASE WHEN action IN ('insert', 'update') THEN in_month ELSE old_claim_month END AS new_claim_month,
       CASE WHEN action IN ('insert', 'update') THEN in_type ELSE old_claim_type END AS new_claim_type
FROM classified
"""

MERGE_AFFECTED_PARTITIONS = "WITH " + (_CANDIDATES + _CLASSIFIED).format(bronze="claim_events") + """,
affected AS (
  SELECT old_claim_month AS claim_month, old_claim_type AS claim_type FROM classified WHERE action = 'update'
  UNION SELECT in_month, in_type FROM classified WHERE action IN ('update', 'insert')
),
after_rows AS (
  SELECT claim_month, claim_type FROM stored
  WHERE claim_id NOT IN (SELECT claim_id FROM classified WHERE action = 'update')
  UNION ALL SELECT in_month, in_type FROM classified WHERE action IN ('update', 'insert')
),
b AS (SELECT claim_month, claim_type, count(*) AS n FROM stored GROUP BY ALL),
a AS (SELECT claim_month, claim_type, count(*) AS n FROM after_rows GROUP BY ALL)
SELECT f.claim_month, f.claim_type, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       coalesce(a.n, 0) = 0 AND coalesce(b.n, 0) > 0 AS becomes_empty
FROM affected AS f
LEFT JOIN b ON f.claim_month = b.claim_month AND f.claim_type = b.claim_type
LEFT JOIN a ON f.claim_month = a.claim_month AND f.claim_type = a.claim_type
"""

REFINE_RUN_METRICS = "WITH " + (_CANDIDATES + _CLASSIFIED).format(bronze="claim_events") + """
SELECT (SELECT count(*) FROM claim_events) AS bronze_rows,
       (SELECT count(*) FROM candidates) AS latest_versions,
       (SELECT count(*) FROM valid) AS valid_rows,
       (SELECT count(*) FROM candidates WHERE len(_failure_reasons) > 0) AS quarantined_rows,
       (SELECT count(*) FROM claim_current) AS silver_rows_before,
       (SELECT count(*) FROM classified WHERE action = 'insert') AS inserted_rows,
       (SELECT count(*) FROM classified WHERE action = 'update') AS updated_rows,
       (SELECT count(*) FROM classified WHERE action = 'stale') AS stale_rows,
       (SELECT count(*) FROM claim_current) + (SELECT count(*) FROM classified WHERE action = 'insert')
         AS silver_rows_after
"""

QUARANTINE_REASON_COUNTS = _with("""
SELECT reason, claim_month, count(DISTINCT claim_id) AS claims
FROM (SELECT claim_id, claim_month, unnest(_failure_reasons) AS reason
      FROM candidates WHERE len(_failure_reasons) > 0) AS q
GROUP BY reason, claim_month
""")


def _share(examined: str, failing: str) -> str:
    return (f"CASE WHEN {examined} = 0 THEN NULL ELSE ({examined} - {failing}) / {examined} END")


def _single(column: str, examined: str, failing: str, mostly: str, table: str = "claim_events") -> str:
    return f"""
SELECT '{column}' AS column_name, examined, failing, {_share('examined', 'failing')} AS pass_share,
       examined = 0 OR {_share('examined', 'failing')} >= {mostly} AS success
FROM (SELECT {examined} AS examined, {failing} AS failing FROM {table}) AS m
"""


EXPECT_NOT_NULL = _single("payer_id", "count(*)", "count(*) FILTER (WHERE payer_id IS NULL)", "1.0")
EXPECT_BETWEEN = _single(
    "claim_amount", "count(*) FILTER (WHERE claim_amount IS NOT NULL AND NOT isnan(claim_amount))",
    "count(*) FILTER (WHERE NOT isnan(claim_amount) AND (claim_amount < 0 OR claim_amount > 10000000))",
    "0.999")
EXPECT_IN_SET = _single(
    "status", "count(status)",
    "count(*) FILTER (WHERE status NOT IN ('submitted', 'adjusted', 'denied', 'paid', 'voided'))", "0.99")
EXPECT_UNIQUE = """
SELECT 'claim_id' AS column_name, examined, failing,
       CASE WHEN examined = 0 THEN NULL ELSE (examined - failing) / examined END AS pass_share,
       examined = 0 OR (examined - failing) / examined >= 1.0 AS success
FROM (SELECT coalesce(sum(n), 0) AS examined, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS failing
      FROM (SELECT claim_id, count(*) AS n FROM claim_events WHERE claim_id IS NOT NULL GROUP BY claim_id))
"""


def _suite_results(suite: str, table: str) -> str:
    """Verdicts of a suite's rules over ``table``; rule parameters are read
    from quality_rules, measures are spelled out per checked column."""
    measures = f"""
m AS (
  SELECT 'expect_column_values_to_not_be_null' AS t, 'claim_id' AS c, count(*) AS e,
         count(*) FILTER (WHERE claim_id IS NULL) AS f FROM {table}
  UNION ALL SELECT 'expect_column_values_to_not_be_null', 'member_id', count(*),
         count(*) FILTER (WHERE member_id IS NULL) FROM {table}
  UNION ALL SELECT 'expect_column_values_to_not_be_null', 'claim_amount', count(*),
         count(*) FILTER (WHERE claim_amount IS NULL OR isnan(claim_amount)) FROM {table}
  UNION ALL SELECT 'expect_column_values_to_not_be_null', 'payer_id', count(*),
         count(*) FILTER (WHERE payer_id IS NULL) FROM {table}
  UNION ALL SELECT 'expect_column_values_to_not_be_null', 'diagnosis_codes', count(*),
         count(*) FILTER (WHERE diagnosis_codes IS NULL) FROM {table}
  UNION ALL SELECT 'expect_column_values_to_be_between', 'claim_amount',
         count(*) FILTER (WHERE claim_amount IS NOT NULL AND NOT isnan(claim_amount)),
         count(*) FILTER (WHERE NOT isnan(claim_amount) AND (claim_amount < r.min_value OR claim_amount > r.max_value))
         FROM {table}, (SELECT * FROM quality_rules WHERE suite = '{suite}'
                        AND expectation_type = 'expect_column_values_to_be_between') AS r
         GROUP BY r.rule_no
  UNION ALL SELECT 'expect_column_values_to_be_in_set', 'claim_type', count(claim_type),
         count(*) FILTER (WHERE NOT list_contains(r.value_set, claim_type))
         FROM {table}, (SELECT * FROM quality_rules WHERE suite = '{suite}' AND column_name = 'claim_type'
                        AND expectation_type = 'expect_column_values_to_be_in_set') AS r
         GROUP BY r.rule_no
  UNION ALL SELECT 'expect_column_values_to_be_in_set', 'status', count(status),
         count(*) FILTER (WHERE NOT list_contains(r.value_set, status))
         FROM {table}, (SELECT * FROM quality_rules WHERE suite = '{suite}' AND column_name = 'status'
                        AND expectation_type = 'expect_column_values_to_be_in_set') AS r
         GROUP BY r.rule_no
  UNION ALL SELECT 'expect_column_values_to_be_unique', 'claim_id', coalesce(sum(n), 0),
         coalesce(sum(n) FILTER (WHERE n > 1), 0)
         FROM (SELECT claim_id, count(*) AS n FROM {table} WHERE claim_id IS NOT NULL GROUP BY claim_id)
)"""
    return f"""WITH {measures},
rules AS (SELECT * FROM quality_rules WHERE suite = '{suite}'),
v AS (
  SELECT r.rule_no, r.expectation_type, r.column_name,
         CASE WHEN r.expectation_type = 'expect_column_to_exist' THEN 0 ELSE m.e END AS examined,
         CASE WHEN r.expectation_type = 'expect_column_to_exist' THEN 0 ELSE m.f END AS failing,
         r.mostly
  FROM rules AS r LEFT JOIN m ON m.t = r.expectation_type AND m.c = r.column_name
)
SELECT rule_no, expectation_type, column_name, examined, failing,
       CASE WHEN examined = 0 THEN NULL ELSE (examined - failing) / examined END AS pass_share,
       CASE WHEN examined IS NULL THEN false WHEN examined = 0 THEN true
            ELSE (examined - failing) / examined >= coalesce(mostly, 1.0) END AS success
FROM v
"""


BRONZE_RULE_RESULTS = _suite_results("bronze", "claim_events")
SILVER_RULE_RESULTS = _suite_results("silver", "claim_current")

UNEXPECTED_VALUES_REPORT = """
SELECT r.rule_no, r.column_name, v.value, count(*) AS row_count
FROM quality_rules AS r,
     (SELECT 'claim_type' AS c, claim_type AS value FROM claim_events
      UNION ALL SELECT 'status', status FROM claim_events) AS v
WHERE r.suite = 'bronze' AND r.expectation_type = 'expect_column_values_to_be_in_set'
  AND v.c = r.column_name AND v.value IS NOT NULL AND NOT list_contains(r.value_set, v.value)
GROUP BY r.rule_no, r.column_name, v.value
"""

CLAIM_VERSION_HISTORY = """
WITH versions AS (SELECT DISTINCT * FROM claim_events),
""" + _LATEST.format(bronze="versions").lstrip() + """
SELECT v.claim_id, count(*) AS versions,
       count(*) FILTER (WHERE v.received_at IS NULL) AS null_received_versions,
       min(v.received_at) AT TIME ZONE 'UTC' AS first_received_at,
       max(v.received_at) AT TIME ZONE 'UTC' AS last_received_at,
       count(DISTINCT v.status) AS distinct_statuses,
       any_value(l.status) AS latest_status, any_value(l.claim_amount) AS latest_amount
FROM versions AS v JOIN latest AS l ON v.claim_id = l.claim_id
GROUP BY v.claim_id
"""

CROSS_MONTH_AMENDMENTS = "WITH " + _LATEST.format(bronze="claim_events") + """,
months AS (
  SELECT claim_id,
         list_sort(list(DISTINCT CAST(date_trunc('month', service_date AT TIME ZONE 'UTC') AS TIMESTAMP))
                   FILTER (WHERE service_date IS NOT NULL)) AS claim_months
  FROM claim_events GROUP BY claim_id
)
SELECT m.claim_id, len(m.claim_months) AS month_count, m.claim_months,
       CAST(date_trunc('month', l.service_date AT TIME ZONE 'UTC') AS TIMESTAMP) AS latest_claim_month
FROM months AS m JOIN latest AS l ON m.claim_id = l.claim_id
WHERE len(m.claim_months) >= 2
"""

EXACT_DUPLICATE_EVENTS = """
SELECT claim_id, received_at AT TIME ZONE 'UTC' AS received_at, _ingested_at AT TIME ZONE 'UTC' AS _ingested_at,
       copies
FROM (SELECT *, count(*) AS copies FROM claim_events GROUP BY ALL) AS g
WHERE copies >= 2
"""

MONTHS_TO_REPUBLISH = """
SELECT CAST(date_trunc('month', service_date AT TIME ZONE 'UTC') AS TIMESTAMP) AS claim_month,
       count(*) AS events, count(DISTINCT claim_id) AS claims
FROM claim_events
WHERE _ingested_at > TIMESTAMPTZ '2024-12-01 00:00:00+00'
GROUP BY 1
"""

EVENTS_LATEST_PER_USER = """
SELECT * FROM events
QUALIFY row_number() OVER (
  PARTITION BY user_id
  ORDER BY ts DESC NULLS LAST, value DESC NULLS LAST, event_id ASC NULLS LAST,
           event_type ASC NULLS LAST, props ASC NULLS LAST) = 1
"""

CLAIM_ARRIVAL_LAG = """
SELECT payer_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_day, count(*) AS events,
       quantile_disc(lag, 0.5) AS median_lag_seconds, quantile_disc(lag, 0.95) AS p95_lag_seconds,
       max(lag) AS max_lag_seconds
FROM (SELECT payer_id, received_at,
             (epoch_us(enqueued_at) - epoch_us(received_at)) / 1e6 AS lag
      FROM claim_events WHERE received_at IS NOT NULL AND enqueued_at IS NOT NULL) AS l
GROUP BY payer_id, received_day
"""

PROVIDER_SHARE_BY_MONTH = """
WITH s AS (SELECT CAST(claim_month AT TIME ZONE 'UTC' AS TIMESTAMP) AS claim_month, payer_id, provider_npi,
                  claim_id, claim_amount FROM claim_current),
t AS (SELECT claim_month, payer_id, count(claim_id) AS n, sum(claim_amount) AS a FROM s GROUP BY ALL),
p AS (SELECT claim_month, payer_id, provider_npi, count(claim_id) AS claims, sum(claim_amount) AS spend
      FROM s WHERE provider_npi IS NOT NULL GROUP BY ALL)
SELECT p.claim_month, p.payer_id, p.provider_npi, p.claims, p.spend,
       CASE WHEN t.n = 0 THEN NULL ELSE p.claims / t.n END AS claim_share,
       CASE WHEN t.a = 0 THEN NULL ELSE p.spend / t.a END AS spend_share
FROM p JOIN t ON p.claim_month = t.claim_month AND p.payer_id IS NOT DISTINCT FROM t.payer_id
"""

EVENTS_PARSE_PROPS = """
SELECT event_id, user_id, k,
       CASE WHEN event_id IS NOT NULL AND user_id IS NOT NULL AND k IS NOT NULL
            THEN 'accepted' ELSE 'dead_letter' END AS route
FROM (
  SELECT event_id, user_id,
         CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                   AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) END AS k
  FROM events
) AS p
"""

# A message is accepted when its body is a JSON object whose claim_id and
# member_id keys (exact case) hold non-null values.
_ROUTED = """
routed AS (
  SELECT *, CASE WHEN NOT json_valid(decode(body)) THEN false
                 WHEN json_type(decode(body)) <> 'OBJECT' THEN false
                 ELSE coalesce(json_type(decode(body), '$.claim_id') <> 'NULL', false)
                      AND coalesce(json_type(decode(body), '$.member_id') <> 'NULL', false) END AS accepted
  FROM claim_messages
)"""

INGEST_RUN_METRICS = "WITH " + _ROUTED + """
SELECT count(*) AS messages, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE NOT accepted) AS dead_letters,
       count(DISTINCT CASE WHEN accepted THEN json_extract_string(
         CASE WHEN accepted THEN decode(body) END, '$.claim_id') END)
         AS accepted_claims,
       count(DISTINCT body) AS distinct_bodies
FROM routed
"""

DEAD_LETTER_SHARE_BY_HOUR = "WITH " + _ROUTED + """
SELECT date_trunc('hour', enqueued_time AT TIME ZONE 'UTC') AS enqueued_hour, count(*) AS messages,
       count(*) FILTER (WHERE NOT accepted) AS dead_letters,
       (count(*) FILTER (WHERE NOT accepted)) / count(*) AS dead_letter_share
FROM routed GROUP BY 1
"""

def _codes(c: str) -> str:
    parts = f"string_split(trim({c}, ' '), '|')"
    return f"list_filter({parts}, lambda x, i: list_position({parts}, x) = i)"


SPLIT_CLAIM_CODES = f"""
SELECT claim_id, received_at AT TIME ZONE 'UTC' AS received_at,
       diagnosis_codes AS _raw_diagnosis_codes, procedure_codes AS _raw_procedure_codes,
       {_codes('diagnosis_codes')} AS diagnosis_codes, {_codes('procedure_codes')} AS procedure_codes
FROM claim_events
"""

# Text fields of an event body as Spark's JSON reader returns them: strings
# as they are, other JSON values as their JSON text, JSON null as NULL.
_EVENT_FIELD = """CASE WHEN NOT ok THEN NULL
     WHEN json_type(b, '$.{f}') IS NULL OR json_type(b, '$.{f}') = 'NULL' THEN NULL
     WHEN json_type(b, '$.{f}') = 'VARCHAR' THEN json_extract_string(b, '$.{f}')
     ELSE CAST(json_extract(b, '$.{f}') AS VARCHAR) END"""

_EVENT_TIME = """CASE WHEN NOT ok THEN NULL
     WHEN json_type(b, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN to_timestamp(CAST(json_extract(b, '$.{f}') AS BIGINT))
     WHEN json_type(b, '$.{f}') = 'VARCHAR' THEN TRY_CAST(json_extract_string(b, '$.{f}') AS TIMESTAMPTZ)
     END AT TIME ZONE 'UTC'"""

_EVENT_AMOUNT = """CASE WHEN NOT ok THEN NULL
     WHEN json_type(b, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(b, '$.{f}') AS DOUBLE)
     END"""

_DECODED = """
decoded AS (
  SELECT partition_id, sequence_number, enqueued_time, body, decode(body) AS b,
         coalesce(json_valid(decode(body)), false)
           AND CASE WHEN json_valid(decode(body)) THEN json_type(decode(body)) = 'OBJECT' ELSE false END AS ok
  FROM claim_messages
)"""

PARSE_CLAIM_MESSAGES = "WITH " + _DECODED + """
SELECT partition_id, sequence_number,
""" + ",\n".join(
    (_EVENT_AMOUNT if f == "claim_amount" else _EVENT_TIME if f in ("service_date", "received_at") else _EVENT_FIELD)
    .format(f=f) + f" AS {f}"
    for f in ("claim_id", "member_id", "payer_id", "provider_npi", "claim_type", "claim_amount", "service_date",
              "received_at", "diagnosis_codes", "procedure_codes", "status")) + """,
       b AS raw_body, enqueued_time AT TIME ZONE 'UTC' AS enqueued_at
FROM decoded
"""

REDELIVERED_MESSAGES = "WITH " + _DECODED + """
SELECT any_value(b) AS raw_body, any_value(""" + _EVENT_FIELD.format(f="claim_id") + """) AS claim_id,
       count(*) AS deliveries, min(enqueued_time) AT TIME ZONE 'UTC' AS first_enqueued_time,
       max(enqueued_time) AT TIME ZONE 'UTC' AS last_enqueued_time
FROM decoded GROUP BY body HAVING count(*) > 1
"""

TOP_MEMBERS_BY_SPEND = """
SELECT payer_id, claim_month, spend_rank, member_id, claims, spend
FROM (
  SELECT payer_id, CAST(claim_month AT TIME ZONE 'UTC' AS TIMESTAMP) AS claim_month, member_id,
         count(claim_id) AS claims, sum(claim_amount) AS spend,
         row_number() OVER (PARTITION BY payer_id, claim_month
                            ORDER BY sum(claim_amount) DESC NULLS LAST, member_id ASC NULLS LAST) AS spend_rank
  FROM claim_current GROUP BY payer_id, claim_month, member_id
) AS r
WHERE spend_rank <= 10
"""

PAYER_ID_VARIANTS = """
SELECT upper(trim(payer_id, ' ')) AS canonical_payer_id, payer_id AS raw_payer_id, count(*) AS row_count
FROM claim_events WHERE payer_id IS NOT NULL GROUP BY payer_id
"""

OUT_OF_ORDER_VERSIONS = """
WITH v AS (SELECT DISTINCT * FROM claim_events WHERE received_at IS NOT NULL)
SELECT r.claim_id, r.received_at AT TIME ZONE 'UTC' AS received_at, r.enqueued_at AT TIME ZONE 'UTC' AS enqueued_at,
       r.newer_versions
FROM (SELECT v.*, (SELECT count(*) FROM v AS s WHERE s.claim_id = v.claim_id AND s.received_at > v.received_at
                     AND s.enqueued_at < v.enqueued_at) AS newer_versions FROM v) AS r
WHERE r.newer_versions > 0
"""

ADJUDICATION_TURNAROUND = _with("""
, claims AS (
  SELECT claim_id, min(received_at) AS first,
         min(received_at) FILTER (status IN ('paid', 'denied')) AS decided,
         max(received_at) FILTER (status = 'paid') > min(received_at) FILTER (status = 'denied') AS overturned
  FROM claim_events WHERE received_at IS NOT NULL GROUP BY claim_id
),
timed AS (
  SELECT l.payer_id, CAST(date_trunc('month', c.first AT TIME ZONE 'UTC') AS TIMESTAMP) AS received_month,
         (epoch_us(c.decided) - epoch_us(c.first)) / 86400000000.0::DOUBLE AS days, c.overturned
  FROM claims AS c JOIN latest AS l USING (claim_id)
)
SELECT payer_id, received_month, count(*), count(days), count(*) - count(days), count(*) FILTER (overturned),
       quantile_disc(days, 0.5), quantile_disc(days, 0.9)
FROM timed GROUP BY payer_id, received_month
""")

OPEN_QUARANTINE = """
WITH r AS (
  SELECT *, min(_silver_loaded_at) OVER (PARTITION BY claim_id) AS first_rejected_at FROM claim_rejects
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC NULLS LAST, _silver_loaded_at DESC NULLS LAST,
    payer_id DESC NULLS LAST, claim_amount DESC NULLS LAST) = 1
),
s AS (
  SELECT claim_id, received_at, claim_amount FROM claim_current
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC NULLS LAST, claim_amount DESC NULLS LAST) = 1
)
SELECT r.claim_id, r.payer_id, r.received_at AT TIME ZONE 'UTC', r.claim_amount, r._failure_reasons,
       r.first_rejected_at AT TIME ZONE 'UTC', s.claim_amount
FROM r LEFT JOIN s USING (claim_id)
WHERE NOT coalesce(s.received_at > r.received_at OR (r.received_at IS NULL AND s.received_at IS NOT NULL), false)
"""

_CODES = "list_distinct(list_filter(list_transform({c}, lambda x: trim(x, ' ')), lambda x: x <> ''))"

DENIALS_BY_PROCEDURE = """
WITH c AS (
  SELECT payer_id, claim_amount, coalesce(status = 'denied', false) AS denied, """ + _CODES.format(c="diagnosis_codes") + """ AS diagnoses,
         unnest(""" + _CODES.format(c="procedure_codes") + """) AS procedure_code
  FROM claim_current
),
d AS (
  SELECT payer_id, procedure_code, diagnosis
  FROM (SELECT payer_id, procedure_code, unnest(diagnoses) AS diagnosis FROM c WHERE denied) AS x
  GROUP BY payer_id, procedure_code, diagnosis
  QUALIFY row_number() OVER (PARTITION BY payer_id, procedure_code ORDER BY count(*) DESC, diagnosis) = 1
)
SELECT t.*, d.diagnosis
FROM (SELECT payer_id, procedure_code, count(*) AS claims, sum(claim_amount), count(*) FILTER (denied),
             count(*) FILTER (denied) / count(*) FROM c GROUP BY payer_id, procedure_code) AS t
LEFT JOIN d ON d.payer_id IS NOT DISTINCT FROM t.payer_id AND d.procedure_code = t.procedure_code
"""

CLAIMS_DEVELOPMENT_TRIANGLE = """
WITH bounds AS (
  SELECT date_trunc('month', min(received_at AT TIME ZONE 'UTC')) AS a, date_trunc('month', max(received_at AT TIME ZONE 'UTC')) AS z
  FROM claim_events
),
months AS (SELECT unnest(generate_series(a::TIMESTAMP, z::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM bounds),
seen AS (
  SELECT months.m, e.* FROM months JOIN claim_events AS e ON e.received_at AT TIME ZONE 'UTC' < months.m + INTERVAL 1 MONTH
),
""" + _LATEST.format(bronze="seen").replace("PARTITION BY claim_id", "PARTITION BY m, claim_id") + """,
valid AS (
  SELECT *, CAST(date_trunc('month', service_date AT TIME ZONE 'UTC') AS TIMESTAMP) AS claim_month FROM latest
  WHERE len(""" + _REASONS + """) = 0
)
SELECT payer_id, claim_month, m, datediff('month', claim_month, m), count(*), sum(claim_amount),
       coalesce(sum(claim_amount) FILTER (status = 'paid'), 0)
FROM valid GROUP BY payer_id, claim_month, m
"""

QUERIES = {
    "expect_not_null": EXPECT_NOT_NULL,
    "expect_between": EXPECT_BETWEEN,
    "expect_in_set": EXPECT_IN_SET,
    "expect_unique": EXPECT_UNIQUE,
    "bronze_rule_results": BRONZE_RULE_RESULTS,
    "silver_rule_results": SILVER_RULE_RESULTS,
    "unexpected_values_report": UNEXPECTED_VALUES_REPORT,
    "claim_version_history": CLAIM_VERSION_HISTORY,
    "cross_month_amendments": CROSS_MONTH_AMENDMENTS,
    "exact_duplicate_events": EXACT_DUPLICATE_EVENTS,
    "months_to_republish": MONTHS_TO_REPUBLISH,
    "top_members_by_spend": TOP_MEMBERS_BY_SPEND,
    "payer_id_variants": PAYER_ID_VARIANTS,
    "claim_arrival_lag": CLAIM_ARRIVAL_LAG,
    "provider_share_by_month": PROVIDER_SHARE_BY_MONTH,
    "out_of_order_versions": OUT_OF_ORDER_VERSIONS,
    "adjudication_turnaround": ADJUDICATION_TURNAROUND,
    "open_quarantine": OPEN_QUARANTINE,
    "denials_by_procedure": DENIALS_BY_PROCEDURE,
    "claims_development_triangle": CLAIMS_DEVELOPMENT_TRIANGLE,
}


def all_queries() -> dict[str, str]:
    return dict(QUERIES)
