"""DuckDB SQL stating what the jobs return, over the input tables as views.

Each constant is named for what it computes.  The tests run these against
the same Parquet tables and compare with the Spark jobs row for row.
Shared pieces (the decoded distinct messages, the route key) are SQL text
spliced into the statements that use them.
"""

from __future__ import annotations


def _key(salt: str, element: str, n: int = 10) -> str:
    """SQL for route key k = first 8 hex digits of md5('<salt>:<element>') mod n + 1."""
    return f"((('0x' || substr(md5('{salt}:' || ({element})::VARCHAR), 1, 8))::BIGINT % {n}) + 1)"


_ATTEMPT = "coalesce(delivery_attempt, 2147483647)"


def _pick(col: str) -> str:
    """A message's value of ``col``: from its earliest delivery that has one."""
    return f"arg_min({col}, ({col} IS NULL, {_ATTEMPT})) AS {col}"


# One row per message_id, each column from the earliest delivery that has a value.
DISTINCT_MESSAGES = f"""(SELECT message_id, {_pick('publish_ts')}, {_pick('ordering_key')}, {_pick('attributes')},
       {_pick('payload')}, min(delivery_attempt) AS delivery_attempt FROM messages GROUP BY message_id)"""


# Distinct messages with the first reason the body cannot become a wide row
# (NULL when it fits) and the decoded id, name and extra_field.
DECODED_MESSAGES_CTE = r"""
dm AS (SELECT * FROM DISTINCT_MESSAGES),
txt AS (SELECT *, CASE WHEN octet_length(payload) > 0 THEN try(decode(payload)) END AS _t FROM dm),
parsed AS (SELECT *, CASE WHEN _t IS NOT NULL AND json_valid(_t) THEN _t::JSON END AS _j FROM txt),
typed AS (
  SELECT *, json_type(_j) AS _jt, json_type(_j, '$.id') AS _it, _j->>'$.id' AS _is,
         json_type(_j, '$.name') AS _nt, json_type(_j, '$.extra_field') AS _et
  FROM parsed),
fitted AS (
  SELECT *,
    CASE
      WHEN octet_length(payload) = 0 THEN 'empty'
      WHEN _t IS NULL THEN 'not utf-8'
      WHEN _j IS NULL THEN 'not json'
      WHEN _jt <> 'OBJECT' THEN 'not an object'
      WHEN NOT (_it IS NULL OR _it = 'NULL'
                OR (_it IN ('BIGINT', 'UBIGINT') AND TRY_CAST(_is AS BIGINT) IS NOT NULL)
                OR (_it = 'VARCHAR' AND regexp_full_match(_is, '-?[0-9]+') AND TRY_CAST(_is AS BIGINT) IS NOT NULL))
        THEN CASE WHEN _it = 'UBIGINT'
                    OR (_it = 'VARCHAR' AND regexp_full_match(_is, '-?[0-9]+'))
                    OR (_it = 'DOUBLE' AND regexp_matches(_t, '"id"\s*:\s*-?[0-9]+\s*[,}\s]'))
                  THEN 'out of range' ELSE 'not an integer' END
      WHEN coalesce(_nt, 'NULL') NOT IN ('NULL', 'VARCHAR') OR coalesce(_et, 'NULL') NOT IN ('NULL', 'VARCHAR')
        THEN 'not a string'
    END AS reason,
    octet_length(payload) = 0 OR _t IS NULL OR _j IS NULL OR _jt <> 'OBJECT' AS _undecodable,
    NOT (_it IS NULL OR _it = 'NULL'
         OR (_it IN ('BIGINT', 'UBIGINT') AND TRY_CAST(_is AS BIGINT) IS NOT NULL)
         OR (_it = 'VARCHAR' AND regexp_full_match(_is, '-?[0-9]+') AND TRY_CAST(_is AS BIGINT) IS NOT NULL)) AS _bad_id
  FROM typed),
decoded AS (
  SELECT message_id, publish_ts, ordering_key, attributes, payload, delivery_attempt, reason,
         CASE WHEN NOT _undecodable THEN _j END AS doc,
         _bad_id AS bad_id, _nt AS name_type, _et AS extra_type,
         _undecodable AS undecodable,
         CASE WHEN NOT _undecodable AND NOT _bad_id THEN TRY_CAST(_is AS BIGINT) END AS id_only,
         CASE WHEN NOT _undecodable AND NOT _bad_id AND coalesce(_nt, 'NULL') IN ('NULL', 'VARCHAR')
              THEN true ELSE false END AS narrow_ok,
         octet_length(payload) AS payload_bytes,
         CASE WHEN reason IS NULL THEN TRY_CAST(_is AS BIGINT) END AS id,
         CASE WHEN reason IS NULL THEN _j->>'$.name' END AS name,
         CASE WHEN reason IS NULL THEN _j->>'$.extra_field' END AS extra_field
  FROM fitted)
""".replace("DISTINCT_MESSAGES", DISTINCT_MESSAGES)

SHARED_KEY = _key("shared", "message_id")
WIDE_KEY = _key("a", "message_id")
NARROW_KEY = _key("i", "message_id")
DEVICE_KEY = _key("device", "ordering_key")

# Rows of the consolidated and keyed tables after a shared-key ingest.
SHARED_KEY_FANOUT_ROWS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT 'ALL_TEST' AS dataset, 'gps_test' AS table_name, id, name, extra_field FROM decoded WHERE reason IS NULL
UNION ALL
SELECT 'INDIVIDUAL_TEST_' || {SHARED_KEY}, 'gps_test', id, name, NULL FROM decoded WHERE reason IS NULL
"""

SHARED_KEY_FANOUT_ROWS_NO_TABLE = f"""
SELECT dataset, id, name, extra_field FROM ({SHARED_KEY_FANOUT_ROWS})
"""

BRANCHED_FANOUT_ROWS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT 'ALL_TEST' AS dataset, 'gps_test' AS table_name, id, name, extra_field FROM decoded WHERE reason IS NULL
UNION ALL
SELECT 'INDIVIDUAL_TEST_' || {NARROW_KEY}, 'gps_test', id, name, NULL FROM decoded WHERE reason IS NULL
"""

DESTINATION_ROW_COUNTS = f"""
WITH {DECODED_MESSAGES_CTE},
keyed AS (SELECT {SHARED_KEY} AS k FROM decoded WHERE reason IS NULL),
ks AS (SELECT range AS k FROM range(0, 11))
SELECT 'ALL_TEST' AS dataset, count(*) AS n_rows FROM keyed
UNION ALL
SELECT 'INDIVIDUAL_TEST_' || ks.k, count(keyed.k) FROM ks LEFT JOIN keyed ON keyed.k = ks.k GROUP BY ks.k
"""

WIDE_ROWS_EVERY_DELIVERY = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT m.message_id, d.id, d.name, d.extra_field FROM messages m JOIN decoded d USING (message_id)
"""

NARROW_ROWS_EVERY_DELIVERY = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT m.message_id, d.id, d.name FROM messages m JOIN decoded d USING (message_id)
"""

CONSOLIDATED_TABLE_ROWS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT id, name, extra_field FROM decoded WHERE reason IS NULL
"""

CONSOLIDATED_TABLE_ROWS_TWICE = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT id, name, extra_field FROM decoded, range(2) WHERE reason IS NULL
"""

ROUTED_TABLE_ROWS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT 'INDIVIDUAL_TEST_' || {SHARED_KEY} AS dataset, id, name FROM decoded WHERE reason IS NULL
"""

CREATED_TABLES = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT DISTINCT 'ALL_TEST' AS dataset, 'gps_test' AS table_name, 'id BIGINT, name STRING, extra_field STRING' AS schema
FROM decoded WHERE reason IS NULL
UNION ALL
SELECT DISTINCT 'INDIVIDUAL_TEST_' || {SHARED_KEY}, 'gps_test', 'id BIGINT, name STRING' FROM decoded WHERE reason IS NULL
"""

CONFORMED_MESSAGES = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT message_id, id, name, extra_field,
       CASE WHEN reason IN ('empty', 'not utf-8', 'not json', 'not an object') THEN 'undecodable' ELSE reason END
FROM decoded
"""

QUARANTINED_MESSAGES = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT message_id, publish_ts, reason, payload_bytes::INT, payload FROM decoded WHERE reason IS NOT NULL
"""

SHARED_KEY_TWO_OUTPUTS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT message_id, 'wide' AS output, {SHARED_KEY}::VARCHAR AS route_key, id, name, extra_field FROM decoded
UNION ALL
SELECT message_id, 'narrow', {SHARED_KEY}::VARCHAR, id, name, NULL FROM decoded
"""

ROUTE_KEYS = f"SELECT DISTINCT message_id, {SHARED_KEY}::VARCHAR AS route_key FROM messages"

INDEPENDENT_KEYS = (f"SELECT DISTINCT message_id, {WIDE_KEY}::VARCHAR AS wide_key, "
                    f"{NARROW_KEY}::VARCHAR AS narrow_key FROM messages")

DESTINATIONS_BY_KEY = f"""
SELECT message_id, s.sink, {SHARED_KEY}::VARCHAR AS destination
FROM (SELECT DISTINCT message_id FROM messages), (VALUES ('all'), ('individual')) s(sink)
"""

NAMESPACED_DESTINATIONS = f"""
SELECT message_id, 'all' AS sink, 'a' || {WIDE_KEY} AS destination, 'ALL_TEST' AS dataset
FROM (SELECT DISTINCT message_id FROM messages)
UNION ALL
SELECT message_id, 'individual', 'i' || {NARROW_KEY}, 'INDIVIDUAL_TEST_' || {NARROW_KEY}
FROM (SELECT DISTINCT message_id FROM messages)
"""

FIXED_TABLE = (f"SELECT DISTINCT message_id, {SHARED_KEY}::VARCHAR AS destination, 'ALL_TEST' AS dataset, "
               f"'gps_test' AS table_name FROM messages")

TEMPLATED_TABLE = (f"SELECT DISTINCT message_id, {SHARED_KEY}::VARCHAR AS destination, "
                   f"'INDIVIDUAL_TEST_' || {SHARED_KEY} AS dataset, 'gps_test' AS table_name FROM messages")

DEVICE_ROUTES = f"""
SELECT message_id, ordering_key,
       CASE WHEN ordering_key IS NOT NULL THEN 'INDIVIDUAL_TEST_' || {DEVICE_KEY} END AS dataset,
       CASE WHEN ordering_key IS NULL THEN 'no destination' END AS reason
FROM {DISTINCT_MESSAGES}
"""

KEY_AGREEMENT = f"""
SELECT count(*) AS n_elements, count(*) FILTER (WHERE {WIDE_KEY} = {NARROW_KEY}) AS n_agree,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {WIDE_KEY} = {NARROW_KEY}))::DOUBLE / count(*) END
FROM (SELECT DISTINCT message_id FROM messages)
"""

KEY_UNIFORMITY = f"""
WITH ids AS (SELECT DISTINCT message_id FROM messages),
keyed AS (
  SELECT 'shared' AS salt, {SHARED_KEY} AS k FROM ids
  UNION ALL SELECT 'a', {WIDE_KEY} FROM ids
  UNION ALL SELECT 'i', {NARROW_KEY} FROM ids),
grid AS (SELECT salt, range AS k FROM (VALUES ('shared'), ('a'), ('i')) s(salt), range(1, 11)),
counts AS (SELECT g.salt, g.k, count(keyed.k) AS c FROM grid g LEFT JOIN keyed USING (salt, k) GROUP BY ALL),
n AS (SELECT count(*) AS n FROM ids)
SELECT salt, n.n, CASE WHEN n.n > 0 THEN sum((c - n.n / 10.0) ^ 2 / (n.n / 10.0)) END,
       CASE WHEN n.n > 0 THEN max(c)::DOUBLE / n.n END
FROM counts, n GROUP BY salt, n.n
"""

SKEW_BY_ROUTING = f"""
WITH ids AS (SELECT * FROM {DISTINCT_MESSAGES}),
r AS (SELECT 'hash' AS routing, {SHARED_KEY} AS k FROM ids
      UNION ALL SELECT 'device', {DEVICE_KEY} FROM ids WHERE ordering_key IS NOT NULL),
c AS (SELECT routing, k, count(*) AS n_rows FROM r GROUP BY ALL)
SELECT routing, 'INDIVIDUAL_TEST_' || k, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY routing),
       n_rows / (sum(n_rows) OVER (PARTITION BY routing) / 10.0)
FROM c
"""

PAYLOAD_SIZE_BY_DESTINATION = f"""
SELECT 'INDIVIDUAL_TEST_' || {SHARED_KEY} AS dataset, count(*), sum(octet_length(payload)),
       max(octet_length(payload)), count(*) FILTER (WHERE octet_length(payload) = 0)
FROM {DISTINCT_MESSAGES} GROUP BY 1
"""

EVENTS_FANOUT_COUNTS = f"""
SELECT 'ALL_TEST' AS dataset, count(*) AS n_rows FROM events
UNION ALL
SELECT 'INDIVIDUAL_TEST_' || {_key("shared", "event_id")}, count(*) FROM events GROUP BY 1
"""

EVENTS_FANOUT_ROWS = f"""
SELECT 'ALL_TEST' AS dataset, event_id AS id, event_type AS name, props AS extra_field FROM events
UNION ALL
SELECT 'INDIVIDUAL_TEST_' || {_key("shared", "event_id")}, event_id, event_type, NULL FROM events
"""

MANY_DESTINATION_COUNTS = "\nUNION ALL\n".join(
    f"SELECT {n}::INT AS n, 'INDIVIDUAL_TEST_' || {_key('shared', 'event_id', n)} AS dataset, count(*) AS n_rows "
    f"FROM events GROUP BY 2" for n in (10, 100, 1000))

EXISTING_PLUS_APPENDED = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT dataset, table_name, id, name, extra_field FROM landed_rows
UNION ALL
SELECT 'ALL_TEST', 'gps_test', id, name, extra_field FROM decoded WHERE reason IS NULL
UNION ALL
SELECT 'INDIVIDUAL_TEST_' || {SHARED_KEY}, 'gps_test', id, name, NULL FROM decoded WHERE reason IS NULL
"""

# -- earlier runs -------------------------------------------------------------

_SINK = ("CASE WHEN upper(dataset) = 'ALL_TEST' THEN 'all' "
         "WHEN starts_with(upper(dataset), 'INDIVIDUAL_TEST_') THEN 'individual' END")

COMMIT_RECONCILIATION = f"""
WITH l AS (SELECT commit_id, {_SINK} AS sink, count(*) AS landed FROM landed_rows GROUP BY 1, 2 HAVING sink IS NOT NULL),
g AS (SELECT commit_id, sink, max(n_rows) FILTER (WHERE finished_ts IS NOT NULL) AS logged_rows,
             bool_or(finished_ts IS NOT NULL) AS finished FROM commit_log GROUP BY ALL)
SELECT coalesce(g.commit_id, l.commit_id), coalesce(g.sink, l.sink), g.logged_rows, coalesce(l.landed, 0),
  CASE WHEN NOT coalesce(g.finished, false) THEN 'uncommitted'
       WHEN coalesce(l.landed, 0) = g.logged_rows THEN 'ok'
       WHEN coalesce(l.landed, 0) < g.logged_rows THEN 'missing rows' ELSE 'extra rows' END
FROM g FULL JOIN l ON g.commit_id = l.commit_id AND g.sink = l.sink
"""

WRITER_HISTORY = """
WITH c AS (SELECT DISTINCT * FROM commit_log),
u AS (SELECT writer_id, batch_id, sink, bool_or(finished_ts IS NOT NULL) AS done FROM c GROUP BY ALL)
SELECT writer_id, count(DISTINCT batch_id), max(batch_id),
       max(batch_id) + 1 - count(DISTINCT batch_id) FILTER (WHERE batch_id >= 0),
       min(started_ts), max(finished_ts),
       (SELECT count(*) FROM u WHERE u.writer_id = c.writer_id AND NOT u.done)
FROM c GROUP BY writer_id
"""

RESUME_POINTS = """
WITH c AS (SELECT DISTINCT * FROM commit_log),
d AS (SELECT writer_id, batch_id, count(DISTINCT sink) FILTER (WHERE sink IN ('all', 'individual')) AS n
      FROM c WHERE finished_ts IS NOT NULL GROUP BY ALL),
w AS (SELECT DISTINCT writer_id FROM c),
lc AS (SELECT w.writer_id,
         (SELECT min(b) - 1 FROM range(0, 100000) r(b)
          WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.writer_id = w.writer_id AND d.batch_id = r.b AND d.n = 2)) AS m
       FROM w)
SELECT writer_id, CASE WHEN m >= 0 THEN m END, CASE WHEN m >= 0 THEN m + 1 ELSE 0 END,
       EXISTS (SELECT 1 FROM d WHERE d.writer_id = lc.writer_id AND d.n = 1 AND d.batch_id > m)
FROM lc
"""

DUPLICATE_LANDED_ROWS = """
SELECT dataset, table_name, id, count(*), count(DISTINCT commit_id),
       count(DISTINCT (coalesce(name, chr(1)) || chr(0) || coalesce(extra_field, chr(1)))) > 1
FROM landed_rows WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

KEYED_TABLE_OVERLAPS = """
WITH k AS (SELECT DISTINCT id, upper(dataset) AS ds FROM landed_rows
           WHERE id IS NOT NULL AND starts_with(upper(dataset), 'INDIVIDUAL_TEST_'))
SELECT id, count(*), string_agg(ds, ',' ORDER BY ds) FROM k GROUP BY id HAVING count(*) > 1
"""

WIDE_NARROW_MISMATCHES = """
SELECT id, count(*) FILTER (WHERE upper(dataset) = 'ALL_TEST') AS w,
       count(*) FILTER (WHERE starts_with(upper(dataset), 'INDIVIDUAL_TEST_')) AS n
FROM landed_rows WHERE id IS NOT NULL GROUP BY id HAVING w <> n
"""

DESTINATION_INVENTORY = """
WITH d AS (SELECT DISTINCT upper(dataset) AS dataset, table_name FROM destinations),
l AS (SELECT upper(dataset) AS dataset, table_name, count(*) AS n, count(DISTINCT commit_id) AS c
      FROM landed_rows GROUP BY ALL)
SELECT coalesce(d.dataset, l.dataset), coalesce(d.table_name, l.table_name), d.dataset IS NOT NULL,
       coalesce(l.n, 0), coalesce(l.c, 0)
FROM d FULL JOIN l ON d.dataset = l.dataset AND d.table_name = l.table_name
"""

ROWS_OF_FINISHED_COMMITS = f"""
SELECT dataset, table_name, commit_id, id, name, extra_field FROM landed_rows l
WHERE EXISTS (SELECT 1 FROM commit_log c WHERE c.commit_id = l.commit_id AND c.finished_ts IS NOT NULL
              AND c.sink = ({_SINK.replace('dataset', 'l.dataset')}))
"""

COMPACTED_TABLES = """
SELECT dataset, table_name, count(*), count(DISTINCT commit_id) FROM landed_rows GROUP BY ALL
"""

_PERMANENT = "('invalid', 'invalidQuery', 'notImplemented', 'row-too-large')"

ERROR_REASON_SUMMARY = f"""
SELECT error_reason, count(*), count(DISTINCT (message_id, sink)), coalesce(error_reason IN {_PERMANENT}, false)
FROM (SELECT DISTINCT * FROM insert_errors) GROUP BY error_reason
"""

ERRORS_BY_DESTINATION_HOUR = f"""
SELECT sink, destination, make_timestamp((epoch_us(attempt_ts) // 3600000000) * 3600000000), count(*),
       count(DISTINCT message_id),
       count(*) FILTER (WHERE error_reason IN {_PERMANENT})
FROM (SELECT DISTINCT * FROM insert_errors) GROUP BY ALL
"""

RETRIES_EXHAUSTED = """
SELECT message_id, sink, max(attempt), count(DISTINCT attempt) FILTER (WHERE attempt > 11),
       min(attempt_ts), max(attempt_ts)
FROM (SELECT DISTINCT * FROM insert_errors) GROUP BY ALL HAVING max(attempt) >= 11
"""

WRITE_OUTCOMES = f"""
WITH e AS (SELECT DISTINCT message_id, sink, attempt, error_reason FROM insert_errors),
a AS (SELECT message_id, sink, attempt,
             arg_min(error_reason, (coalesce(error_reason IN {_PERMANENT}, false) = false, coalesce(error_reason, '')))
               AS reason,
             bool_or(coalesce(error_reason IN {_PERMANENT}, false)) AS perm
      FROM e WHERE attempt <= 11 GROUP BY ALL),
p AS (SELECT DISTINCT message_id, sink FROM e),
s AS (SELECT message_id, sink, min(attempt) FILTER (WHERE perm) AS fp, max(attempt) AS lf,
             bool_or(attempt = 11) AS at11 FROM a GROUP BY ALL)
SELECT p.message_id, p.sink,
  CASE WHEN s.fp IS NOT NULL THEN 'rejected' WHEN s.at11 THEN 'gave up' ELSE 'written' END,
  (CASE WHEN s.fp IS NOT NULL THEN s.fp WHEN s.at11 THEN 11 ELSE coalesce(s.lf, 0) + 1 END)::INT,
  CASE WHEN s.fp IS NOT NULL THEN (SELECT reason FROM a WHERE a.message_id = p.message_id AND a.sink = p.sink AND a.attempt = s.fp)
       WHEN s.at11 THEN (SELECT reason FROM a WHERE a.message_id = p.message_id AND a.sink = p.sink AND a.attempt = 11) END
FROM p LEFT JOIN s USING (message_id, sink)
"""


def _floor_ts(col: str, micros: int) -> str:
    return f"make_timestamp((epoch_us({col}) // {micros}) * {micros})"


def _attribute(name: str) -> str:
    """Attribute value by case-insensitive key, the exact lower-case key first, trimmed, '' as NULL."""
    raw = (f"CASE WHEN list_contains(map_keys(attributes), '{name}') THEN attributes['{name}'] "
           f"ELSE (list_filter(map_entries(attributes), lambda e: lower(e.key) = '{name}'))[1].value END")
    return f"nullif(regexp_replace({raw}, '^\\s+|\\s+$', '', 'g'), '')"


FLUSH_WINDOW_COUNTS = f"""
WITH {DECODED_MESSAGES_CTE}, ok AS (SELECT * FROM decoded WHERE reason IS NULL),
r AS (SELECT {_floor_ts('publish_ts', 300_000_000)} AS w, 'ALL_TEST' AS ds FROM ok
      UNION ALL SELECT {_floor_ts('publish_ts', 300_000_000)}, 'INDIVIDUAL_TEST_' || {SHARED_KEY} FROM ok)
SELECT w, ds, count(*) FROM r GROUP BY ALL
"""

MESSAGES_PER_MINUTE = f"""
SELECT {_floor_ts('publish_ts', 60_000_000)} AS m, count(DISTINCT message_id), count(*),
       count(DISTINCT message_id) / 60.0
FROM messages GROUP BY 1
"""

TOP_DEVICES = f"""
WITH d AS (SELECT message_id, {_attribute('device_id')} AS device_id FROM {DISTINCT_MESSAGES}),
c AS (SELECT device_id, count(*) AS n FROM d WHERE device_id IS NOT NULL GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY n DESC, device_id ASC) AS rank, device_id, n FROM c)
SELECT rank::INT, device_id, n FROM r WHERE rank <= 10
"""

HEAVY_HITTERS = f"""
WITH d AS (SELECT * FROM {DISTINCT_MESSAGES} WHERE ordering_key IS NOT NULL),
c AS (SELECT ordering_key, count(*) AS n FROM d GROUP BY 1)
SELECT ordering_key, n FROM c WHERE n >= 0.05 * (SELECT count(*) FROM d)
"""

REDELIVERIES_COLLAPSED = f"""
SELECT message_id, {_pick('publish_ts')}, {_pick('ordering_key')}, {_pick('attributes')}, {_pick('payload')},
       count(*), max(delivery_attempt)
FROM messages GROUP BY message_id
"""

PUBLISHER_RETRIES = f"""
WITH {DECODED_MESSAGES_CTE}, ok AS (SELECT * FROM decoded WHERE id_only IS NOT NULL)
SELECT id_only, count(*), arg_min(message_id, (publish_ts, message_id)), min(publish_ts), max(publish_ts)
FROM ok GROUP BY id_only
"""

DEVICE_LATEST_ROWS = f"""
WITH {DECODED_MESSAGES_CTE}, ok AS (SELECT * FROM decoded WHERE reason IS NULL AND ordering_key IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ordering_key ORDER BY publish_ts DESC, message_id DESC) AS rn FROM ok)
SELECT ordering_key, message_id, publish_ts, id, name, extra_field FROM r WHERE rn = 1
"""

REJECT_RATE_BY_DEVICE = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT ordering_key, count(*), count(*) FILTER (WHERE reason IS NOT NULL),
       (count(*) FILTER (WHERE reason IS NOT NULL))::DOUBLE / count(*)
FROM decoded WHERE ordering_key IS NOT NULL GROUP BY 1
"""

NORMALIZED_ATTRIBUTES = f"""
SELECT message_id, {_attribute('device_id')}, lower({_attribute('event_type')}),
       CASE WHEN regexp_full_match({_attribute('schema_version')}, '[0-9]+')
            THEN TRY_CAST({_attribute('schema_version')} AS INTEGER) END,
       {_attribute('content_type')}, {_attribute('source_region')}
FROM {DISTINCT_MESSAGES}
"""

DECODED_PAYLOADS = f"""
WITH {DECODED_MESSAGES_CTE},
k AS (SELECT *, list_distinct(json_keys(doc)) AS keys FROM decoded)
SELECT message_id, payload_bytes::INT, NOT undecodable,
       CASE WHEN NOT undecodable THEN len(keys)::INT END,
       CASE WHEN NOT undecodable THEN
         array_to_string(list_sort(list_filter(keys, lambda x: x NOT IN ('id', 'name', 'extra_field'))), ',') END
FROM k
"""

UNKNOWN_FIELDS = f"""
WITH {DECODED_MESSAGES_CTE},
k AS (SELECT message_id, unnest(list_distinct(json_keys(doc))) AS field FROM decoded WHERE NOT undecodable)
SELECT field, count(*) FROM k WHERE field NOT IN ('id', 'name', 'extra_field') GROUP BY 1
"""

EVENT_TYPE_ROUTES = f"""
WITH {DECODED_MESSAGES_CTE},
e AS (SELECT *, lower({_attribute('event_type')}) AS et FROM decoded),
r AS (SELECT *, CASE WHEN NOT narrow_ok THEN 'bad payload' WHEN et IS NULL THEN 'no destination' END AS why FROM e)
SELECT message_id, CASE WHEN why IS NULL THEN 'EVENT_' || upper(et) END,
       CASE WHEN why IS NULL THEN 'gps_test' END,
       CASE WHEN why IS NULL THEN id_only END,
       CASE WHEN why IS NULL THEN doc->>'$.name' END, why
FROM r
"""

EVENTS_AS_MESSAGES = """
SELECT event_id::VARCHAR, ts,
       map_from_entries(list_filter([{'key': 'user_id', 'value': user_id::VARCHAR},
                                     {'key': 'event_type', 'value': event_type}], lambda e: e.value IS NOT NULL)),
       encode(props)
FROM events
"""

CATALOG_VALIDATION = """
WITH d AS (SELECT *, list_transform(fields, lambda f: {'name': f.name, 'type': f.type,
                                                  'mode': coalesce(f.mode, 'NULLABLE')}) AS decl FROM destinations),
g AS (SELECT sink, destination, count(*) AS n, count(DISTINCT decl) AS s,
             count(DISTINCT (upper(dataset), table_name)) AS t, bool_or(dataset <> upper(dataset)) AS lower_case
      FROM d GROUP BY ALL)
SELECT sink, destination, n, s, t,
  CASE WHEN s > 1 OR t > 1 THEN 'conflict' WHEN n > 1 THEN 'repeated' WHEN lower_case THEN 'case' ELSE 'ok' END
FROM g
"""

PROVISION_PLAN = """
WITH d AS (SELECT DISTINCT * FROM destinations),
a AS (SELECT upper(dataset) AS dataset, table_name,
             list_transform(fields, lambda f: {'name': f.name, 'type': f.type}) AS decl FROM d),
v AS (SELECT *, list_bool_or(list_transform(decl, lambda f: coalesce(f.type NOT IN ('INTEGER', 'STRING'), true)
                                                     OR coalesce(f.name = '', true)))
               OR len(list_distinct(list_transform(decl, lambda f: f.name))) <> len(decl) AS bad FROM a),
g AS (SELECT dataset, table_name, count(DISTINCT decl) AS n, bool_or(bad) AS bad, any_value(decl) AS decl
      FROM v GROUP BY ALL)
SELECT dataset, table_name,
  CASE WHEN n = 1 AND NOT bad THEN array_to_string(list_transform(decl, lambda f: f.name || ' ' ||
       CASE f.type WHEN 'INTEGER' THEN 'BIGINT' ELSE f.type END), ', ') END,
  CASE WHEN n > 1 THEN 'conflict' WHEN bad THEN 'invalid' ELSE 'created' END
FROM g
"""

UPSERTED_TABLES = f"""
WITH {DECODED_MESSAGES_CTE}, ok AS (SELECT * FROM decoded WHERE reason IS NULL),
rows AS (
  SELECT upper(dataset) AS dataset, id, name, extra_field, 0 AS src, NULL::TIMESTAMPTZ AS ts, NULL AS mid
  FROM landed_rows
  UNION ALL SELECT 'ALL_TEST', id, name, extra_field, 1, publish_ts, message_id FROM ok
  UNION ALL SELECT 'INDIVIDUAL_TEST_' || {SHARED_KEY}, id, name, NULL, 1, publish_ts, message_id FROM ok),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset, id ORDER BY src DESC, ts DESC NULLS LAST,
             mid DESC NULLS LAST, name DESC NULLS LAST, extra_field DESC NULLS LAST) AS rn
           FROM rows WHERE id IS NOT NULL)
SELECT dataset, 'gps_test', id, name, extra_field FROM ranked WHERE rn = 1
UNION ALL SELECT dataset, 'gps_test', id, name, extra_field FROM rows WHERE id IS NULL
"""

NEW_IDS_APPENDED = f"""
WITH {DECODED_MESSAGES_CTE}, ok AS (SELECT * FROM decoded WHERE reason IS NULL),
have AS (SELECT DISTINCT id FROM landed_rows WHERE upper(dataset) = 'ALL_TEST' AND id IS NOT NULL),
fresh AS (SELECT * FROM ok WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM have)),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY publish_ts, message_id) AS rn
                         FROM fresh) WHERE rn = 1),
chosen AS (SELECT message_id, id, name, extra_field FROM first
           UNION ALL SELECT message_id, id, name, extra_field FROM ok WHERE id IS NULL)
SELECT 'ALL_TEST', id, name, extra_field FROM chosen
UNION ALL SELECT 'INDIVIDUAL_TEST_' || {SHARED_KEY}, id, name, NULL FROM chosen
"""

_RUNNABLE_SCHEDULES = """
d AS (SELECT DISTINCT * FROM tick_schedules),
g AS (SELECT schedule_id, count(*) AS n, any_value(start_ts) AS s, any_value(interval_ms) AS i,
             any_value(stop_after_ms) AS st, any_value(enabled) AS e FROM d GROUP BY schedule_id),
ok AS (SELECT * FROM g WHERE n = 1 AND s IS NOT NULL AND i > 0 AND st >= 0 AND e),
ticks AS (SELECT schedule_id, s, i, range AS tick_id FROM ok, range(0, CAST(ceil(st / i) AS BIGINT)))
"""

TICKS_OF_RUNNABLE_SCHEDULES = f"""
WITH {_RUNNABLE_SCHEDULES}
SELECT schedule_id, tick_id, s + to_microseconds(tick_id * i * 1000) FROM ticks
"""

TICK_FANOUT_ROWS = f"""
WITH {_RUNNABLE_SCHEDULES}
SELECT 'ALL_TEST', 'gps_test', tick_id, 'Long', 'test' FROM ticks WHERE schedule_id = 1
UNION ALL
SELECT 'INDIVIDUAL_TEST_' || {_key('i', 'tick_id')}, 'gps_test', tick_id, 'Long', NULL FROM ticks WHERE schedule_id = 1
"""

SPLIT_BY_TARGET = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT message_id, CASE WHEN reason IS NULL THEN 'ALL_TEST.gps_test' ELSE 'ALL_TEST.gps_rejects' END,
       CASE WHEN reason IN ('empty', 'not utf-8', 'not json', 'not an object') THEN 'undecodable' ELSE reason END,
       CASE WHEN NOT undecodable THEN doc->>'$.id' END, id
FROM decoded
"""


_TYPE_OF = "(list_filter(cat.fields, lambda f: f.name = '{0}'))[1].type"

CATALOG_FITTED_ROWS = f"""
WITH {DECODED_MESSAGES_CTE},
el AS (SELECT d.*, s.sink, {SHARED_KEY}::VARCHAR AS destination
       FROM decoded d, (VALUES ('all'), ('individual')) s(sink) WHERE NOT undecodable),
cat AS (SELECT sink, destination, count(*) AS n, any_value(dataset) AS dataset, any_value(table_name) AS table_name,
               any_value(fields) AS fields FROM (SELECT DISTINCT * FROM destinations) GROUP BY ALL),
j AS (SELECT el.*, cat.n, cat.dataset AS ds, cat.table_name AS tn,
             {_TYPE_OF.format('id')} AS t_id, {_TYPE_OF.format('name')} AS t_name,
             {_TYPE_OF.format('extra_field')} AS t_extra
      FROM el LEFT JOIN cat USING (sink, destination)),
r AS (SELECT *, CASE
        WHEN n IS NULL THEN 'no destination'
        WHEN n > 1 THEN 'schema conflict'
        WHEN (t_id = 'INTEGER' AND bad_id)
          OR (t_id = 'STRING' AND coalesce(json_type(doc, '$.id'), 'NULL') NOT IN ('NULL', 'VARCHAR'))
          OR (t_name = 'STRING' AND coalesce(name_type, 'NULL') NOT IN ('NULL', 'VARCHAR'))
          OR (t_name = 'INTEGER' AND NOT (coalesce(name_type, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
                                          OR (name_type = 'VARCHAR' AND regexp_full_match(doc->>'$.name', '-?[0-9]+'))))
          OR (t_extra = 'STRING' AND coalesce(extra_type, 'NULL') NOT IN ('NULL', 'VARCHAR'))
          THEN 'bad value' END AS why FROM j)
SELECT message_id, sink,
       CASE WHEN why IS NULL THEN ds END, CASE WHEN why IS NULL THEN tn END,
       CASE WHEN why IS NULL AND t_id = 'INTEGER' THEN TRY_CAST(doc->>'$.id' AS BIGINT)
            WHEN why IS NULL AND t_id = 'STRING' THEN TRY_CAST(doc->>'$.id' AS BIGINT) END,
       CASE WHEN why IS NULL AND t_name IS NOT NULL THEN doc->>'$.name' END,
       CASE WHEN why IS NULL AND t_extra IS NOT NULL THEN doc->>'$.extra_field' END,
       why
FROM r
"""


DESTINATION_FRESHNESS = f"""
WITH f AS (SELECT commit_id, sink, min(finished_ts) AS fin FROM commit_log WHERE finished_ts IS NOT NULL GROUP BY ALL),
l AS (SELECT upper(dataset) AS dataset, table_name, fin FROM landed_rows
      JOIN f ON f.commit_id = landed_rows.commit_id AND f.sink = ({_SINK})),
t AS (SELECT dataset, table_name, count(*) AS n, max(fin) AS last_finished FROM l GROUP BY ALL)
SELECT dataset, table_name, n, last_finished,
       (epoch_us((SELECT max(publish_ts) FROM messages)) - epoch_us(last_finished)) / 1e6
FROM t
"""

REJECTS_BY_DESTINATION_WINDOW = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT {_floor_ts('publish_ts', 300_000_000)}, 'INDIVIDUAL_TEST_' || {SHARED_KEY}, reason, count(*)
FROM decoded WHERE reason IS NOT NULL GROUP BY ALL
"""


_CONFORMING_PER_DESTINATION = """
r AS (SELECT FLOOR AS w, 'ALL_TEST' AS ds FROM decoded WHERE reason IS NULL
      UNION ALL SELECT FLOOR, 'INDIVIDUAL_TEST_' || KEY FROM decoded WHERE reason IS NULL)
"""

WRITER_SHARDS = f"""
WITH {DECODED_MESSAGES_CTE}, {_CONFORMING_PER_DESTINATION.replace('FLOOR', _floor_ts('publish_ts', 300_000_000))
                                                         .replace('KEY', SHARED_KEY)},
f AS (SELECT ds, w, count(*) AS n FROM r GROUP BY ALL),
g AS (SELECT f.w, f.ds, f.n, greatest(1, ceil(greatest(f.n, coalesce(p.n, 0)) / 500))::INT AS shards
      FROM f LEFT JOIN f p ON p.ds = f.ds AND p.w = f.w - INTERVAL 5 MINUTE)
SELECT w, ds, n, shards, n / shards FROM g
"""

MINUTE_ANOMALIES = f"""
WITH c AS (SELECT epoch_us({_floor_ts('publish_ts', 60_000_000)}) // 60000000 AS m, count(DISTINCT message_id) AS n
           FROM messages GROUP BY 1),
span AS (SELECT range AS m FROM range((SELECT min(m) FROM c), (SELECT max(m) FROM c) + 1)),
s AS (SELECT span.m, coalesce(c.n, 0) AS n, ((span.m // 60 + 72) % 168)::INT AS how FROM span LEFT JOIN c USING (m)),
norm AS (SELECT how, avg(n) AS e, stddev_pop(n) AS sd FROM s GROUP BY how)
SELECT make_timestamp(s.m * 60000000), s.how, s.n, norm.e,
       CASE WHEN sd > 0 THEN (s.n - e) / sd ELSE 0.0 END AS z,
       abs(CASE WHEN sd > 0 THEN (s.n - e) / sd ELSE 0.0 END) > 3.0
FROM s JOIN norm USING (how)
"""

NEXT_HOUR_FORECAST = f"""
WITH {DECODED_MESSAGES_CTE}, {_CONFORMING_PER_DESTINATION.replace('FLOOR', _floor_ts('publish_ts', 3_600_000_000))
                                                         .replace('KEY', SHARED_KEY)},
h AS (SELECT ds, w, count(*) AS n FROM r GROUP BY ALL),
nxt AS (SELECT {_floor_ts('max(publish_ts)', 3_600_000_000)} + INTERVAL 1 HOUR AS fh FROM messages),
j AS (SELECT h.*, nxt.fh, (epoch_us(nxt.fh) - epoch_us(h.w)) / 3600000000 AS age FROM h CROSS JOIN nxt)
SELECT ds, fh,
       round(coalesce(avg(n) FILTER (WHERE age % 24 = 0 AND age <= 168), sum(n) FILTER (WHERE age <= 24) / 24.0, 0), 2),
       CASE WHEN count(*) FILTER (WHERE age % 24 = 0 AND age <= 168) > 0 THEN 'same hour of day'
            ELSE 'last 24 hours' END
FROM j GROUP BY ds, fh
"""


COMMIT_SIZE_PROFILE = f"""
WITH t AS (SELECT commit_id, {_SINK} AS sink, upper(dataset) AS ds, count(*) AS n FROM landed_rows
           GROUP BY 1, 2, 3 HAVING sink IS NOT NULL),
s AS (SELECT commit_id, sink, sum(n) AS landed, count(*) AS tables, max(n) AS biggest FROM t GROUP BY 1, 2),
c AS (SELECT commit_id, sink, min(started_ts) AS st, min(finished_ts) AS fi FROM commit_log GROUP BY 1, 2)
SELECT s.commit_id, s.sink, s.landed, s.tables, s.biggest, (epoch_us(c.fi) - epoch_us(c.st)) / 1e6
FROM s LEFT JOIN c ON c.commit_id = s.commit_id AND c.sink = s.sink
"""


def _fits_integer(field: str) -> str:
    """SQL: a JSON field of ``doc`` is absent, null or an integer as stored tables accept it."""
    kind, text = f"json_type(doc, '{field}')", f"(doc->>'{field}')"
    return f"""(coalesce({kind}, 'NULL') = 'NULL' OR TRY_CAST({text} AS BIGINT) IS NOT NULL
                AND ({kind} IN ('BIGINT', 'UBIGINT') OR {kind} = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+')))"""


def _number(field: str) -> str:
    """SQL: a JSON number of ``doc``, else NULL."""
    return f"CASE WHEN json_type(doc, '{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc->>'{field}')::DOUBLE END"


def _fits_number(field: str) -> str:
    return f"(coalesce(json_type(doc, '{field}'), 'NULL') = 'NULL' OR {_number(field)} IS NOT NULL)"


ROWS_WITH_OWN_FIELDS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT 'ALL_TEST' AS dataset, 'gps_test' AS table_name, id, name, extra_field, {_number('$.lat')} AS lat, {_number('$.lon')} AS lon,
       NULL::DOUBLE AS speed_kmh
FROM decoded WHERE reason IS NULL AND {_fits_number('$.lat')} AND {_fits_number('$.lon')}
UNION ALL
SELECT 'INDIVIDUAL_TEST_' || {SHARED_KEY}, 'gps_test', id_only, doc->>'$.name', NULL, NULL, NULL, {_number('$.speed_kmh')}
FROM decoded WHERE narrow_ok AND {_fits_number('$.speed_kmh')}
"""

_FIX_TIME = """CASE WHEN json_type(doc, '$.fix_ts') = 'VARCHAR'
      AND regexp_full_match(doc->>'$.fix_ts', '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z')
    THEN TRY_CAST(doc->>'$.fix_ts' AS TIMESTAMPTZ) END"""

ROWS_ACROSS_SCHEMA_CHANGE = f"""
WITH {DECODED_MESSAGES_CTE}, split AS (SELECT *, publish_ts < TIMESTAMP '2026-03-05' AS early FROM decoded WHERE reason IS NULL)
SELECT id, name, extra_field, CASE WHEN NOT early THEN {_FIX_TIME} END AS fix_ts,
       CASE WHEN NOT early THEN doc->>'$.meta.fw' END AS fw, CASE WHEN NOT early THEN (doc->>'$.meta.sat')::BIGINT END AS sat
FROM split
WHERE early OR (coalesce(json_type(doc, '$.fix_ts'), 'NULL') = 'NULL' OR {_FIX_TIME} IS NOT NULL)
  AND coalesce(json_type(doc, '$.meta'), 'NULL') IN ('NULL', 'OBJECT')
  AND coalesce(json_type(doc, '$.meta.fw'), 'NULL') IN ('NULL', 'VARCHAR') AND {_fits_integer('$.meta.sat')}
"""

STORED_ROWS_WITH_POSITIONS = f"""
WITH {DECODED_MESSAGES_CTE},
latest AS (SELECT id_only AS id, arg_max(struct_pack(lat := {_number('$.lat')}, lon := {_number('$.lon')}), (publish_ts, message_id)) AS p
           FROM decoded WHERE id_only IS NOT NULL GROUP BY 1)
SELECT commit_id, l.id, name, extra_field, p.lat, p.lon
FROM landed_rows l LEFT JOIN latest USING (id) WHERE upper(dataset) = 'ALL_TEST'
"""

# A number's text as digits and a power of ten; DECIMAL(38, 9) holds it if no digit is lost.
REPLAYED_ROWS = f"""
WITH {DECODED_MESSAGES_CTE},
r AS (SELECT *, CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc->>'$.id'
                     ELSE regexp_extract(decode(payload), '"id"\\s*:\\s*(-?[0-9][-+.eE0-9]*)', 1) END AS t
      FROM decoded WHERE reason IS NOT NULL AND NOT undecodable
        AND coalesce(name_type, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(extra_type, 'NULL') IN ('NULL', 'VARCHAR')),
p AS (SELECT *, regexp_extract(t, '^-?([0-9]+)', 1) AS whole, regexp_extract(t, '\\.([0-9]+)', 1) AS part,
             coalesce(TRY_CAST(regexp_extract(t, '[eE]([-+]?[0-9]+)$', 1) AS INT), 0) AS power
      FROM r WHERE regexp_full_match(t, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][-+]?[0-9]+)?')),
f AS (SELECT *, whole || part AS digits FROM p),
n AS (SELECT *, t::DECIMAL(38, 9) AS v FROM f
      WHERE length(rtrim(digits, '0')) - length(whole) - power <= 9 AND length(ltrim(digits, '0')) - length(part) + power <= 29)
SELECT message_id, 'ALL_TEST' AS dataset, v AS id, doc->>'$.name' AS name, doc->>'$.extra_field' AS extra_field FROM n
UNION ALL
SELECT message_id, 'INDIVIDUAL_TEST_' || {SHARED_KEY}, v, doc->>'$.name', NULL FROM n
"""

ROWS_BY_ACCEPTANCE = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT CASE WHEN octet_length(encode(extra_field)) > 10000 THEN 'ALL_TEST.gps_rejects' ELSE 'ALL_TEST.gps_test' END AS target,
       id, name, extra_field
FROM decoded WHERE reason IS NULL
"""

CONSOLIDATED_TABLE_VERSIONS = f"""
WITH {DECODED_MESSAGES_CTE},
stored AS (SELECT id, name, extra_field FROM landed_rows WHERE upper(dataset) = 'ALL_TEST'),
appended AS (SELECT * FROM stored UNION ALL SELECT id, name, extra_field FROM decoded WHERE reason IS NULL)
SELECT 1 AS version, *, count(*) AS n_copies FROM stored GROUP BY ALL
UNION ALL SELECT 2, *, count(*) FROM appended GROUP BY ALL
UNION ALL SELECT DISTINCT 3, *, 1 FROM appended
"""

_FINISHED = "(SELECT DISTINCT commit_id, sink FROM commit_log WHERE finished_ts IS NOT NULL)"

MESSAGE_ENDS = f"""
WITH {DECODED_MESSAGES_CTE}, sinks(sink) AS (VALUES ('all'), ('individual')),
landed AS (SELECT DISTINCT l.id, f.sink FROM landed_rows l JOIN {_FINISHED} f
           ON f.commit_id = l.commit_id AND f.sink = {_SINK.replace('dataset', 'l.dataset')}),
failed AS (SELECT DISTINCT message_id, sink FROM insert_errors
           WHERE attempt = 11 OR (attempt < 11 AND error_reason IN {_PERMANENT})),
noted AS (SELECT DISTINCT d.message_id, f.sink FROM dedup_ledger d JOIN {_FINISHED} f USING (commit_id))
SELECT d.message_id, s.sink,
       CASE WHEN d.reason IS NOT NULL THEN 'unwritable' WHEN d.id IS NULL THEN 'no id'
            WHEN l.id IS NOT NULL THEN 'stored' WHEN e.message_id IS NOT NULL THEN 'failed'
            WHEN n.message_id IS NOT NULL THEN 'lost' ELSE 'waiting' END
FROM decoded d CROSS JOIN sinks s LEFT JOIN landed l ON l.id = d.id AND l.sink = s.sink
LEFT JOIN failed e ON e.message_id = d.message_id AND e.sink = s.sink
LEFT JOIN noted n ON n.message_id = d.message_id AND n.sink = s.sink
"""

REDRIVEN_ROWS = f"""
WITH {DECODED_MESSAGES_CTE},
given_up AS (SELECT message_id, sink FROM insert_errors WHERE attempt <= 11 AND sink IN ('all', 'individual') GROUP BY ALL
             HAVING bool_or(attempt = 11) AND NOT bool_or(coalesce(error_reason IN {_PERMANENT}, false)))
SELECT message_id, CASE sink WHEN 'all' THEN 'ALL_TEST' ELSE 'INDIVIDUAL_TEST_' || {SHARED_KEY} END, id, name,
       CASE sink WHEN 'all' THEN extra_field END
FROM given_up g JOIN decoded d USING (message_id)
WHERE reason IS NULL AND NOT EXISTS (SELECT 1 FROM landed_rows l WHERE l.id = d.id AND {_SINK.replace('dataset', 'l.dataset')} = g.sink)
"""

ERROR_ONSETS = """
WITH m AS (SELECT message_id, min(publish_ts) AS publish_ts FROM messages GROUP BY 1),
o AS (SELECT sink, error_reason, min(attempt_ts) AS first_ts FROM insert_errors GROUP BY ALL),
c AS (SELECT *, (epoch_us(first_ts) - (SELECT min(epoch_us(publish_ts)) FROM m)) / 1e6 AS elapsed_s,
             (SELECT count(*) FROM m WHERE m.publish_ts <= o.first_ts) AS n FROM o)
SELECT sink, error_reason, first_ts, elapsed_s, n, CASE WHEN elapsed_s > 0 THEN n / elapsed_s END FROM c
"""

RESHARDED_ROWS = f"""
SELECT 'INDIVIDUAL_TEST_' || {_key('shared', "coalesce(id::VARCHAR, '')", 16)}, commit_id, id, name
FROM landed_rows WHERE starts_with(upper(dataset), 'INDIVIDUAL_TEST_')
"""

ROWS_BY_REGION = f"""
WITH {DECODED_MESSAGES_CTE},
regions AS (SELECT message_id, arg_min(region, {_ATTEMPT}) AS region
            FROM (SELECT message_id, delivery_attempt, lower({_attribute('source_region')}) AS region FROM messages)
            WHERE region IS NOT NULL GROUP BY 1),
ok AS (SELECT *, replace(region, '-', '_') AS catalog FROM decoded JOIN regions USING (message_id)
       WHERE reason IS NULL AND region IN ('eu-west', 'eu-central', 'us-east', 'ap-south'))
SELECT catalog, 'ALL_TEST', id, name, extra_field FROM ok
UNION ALL SELECT catalog, 'INDIVIDUAL_TEST_' || {SHARED_KEY}, id, name, NULL FROM ok
"""

TRIPS = f"""
WITH r AS (SELECT CASE WHEN ordering_key IS NOT NULL THEN regexp_replace(ordering_key, '^\\s+|\\s+$', '', 'g')
                       ELSE {_attribute('device_id')} END AS tracker, payload, min(publish_ts) AS ts FROM messages GROUP BY 1, 2),
t AS (SELECT *, CASE WHEN octet_length(payload) > 0 THEN try(decode(payload)) END AS body FROM r WHERE tracker <> ''),
j AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS doc FROM t),
p AS (SELECT tracker, payload, ts, (doc->>'$.lat')::DOUBLE AS lat, (doc->>'$.lon')::DOUBLE AS lon,
             CASE WHEN json_type(doc, '$.speed_kmh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc->>'$.speed_kmh')::DOUBLE END AS speed
      FROM j WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(doc, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
q AS (SELECT *, lag(ts) OVER w AS ts0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0 FROM p
      WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 WINDOW w AS (PARTITION BY tracker ORDER BY ts, payload)),
s AS (SELECT *, ts0 IS NULL OR epoch_us(ts) - epoch_us(ts0) >= 1800000000 AS starts FROM q),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY tracker ORDER BY ts, payload) AS trip FROM s)
SELECT tracker, min(ts), max(ts), count(*),
       sum(CASE WHEN starts THEN 0 ELSE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) END), max(speed)
FROM n GROUP BY tracker, trip
"""

WATERMARK_DROPS = """
WITH a AS (SELECT message_id, publish_ts, row_number() OVER () AS i FROM messages),
m AS (SELECT message_id, epoch_us(publish_ts) AS t,
             max(epoch_us(publish_ts)) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM a),
d AS (SELECT unnest([10, 60, 360, 720, 1440, 2880])::BIGINT AS delay),
x AS (SELECT delay, message_id, coalesce(t < newest - delay * 60000000, false) AS late,
             coalesce((t // 300000000 + 1) * 300000000 <= newest - delay * 60000000, false) AS closed FROM m CROSS JOIN d),
g AS (SELECT delay, message_id, count(*) FILTER (WHERE late) AS n, count(*) FILTER (WHERE closed) AS c, bool_and(late) AS lost FROM x GROUP BY ALL)
SELECT d.delay, coalesce(sum(n), 0)::BIGINT, count(*) FILTER (WHERE lost), coalesce(sum(c), 0)::BIGINT
FROM d LEFT JOIN g ON g.delay = d.delay GROUP BY d.delay
"""
