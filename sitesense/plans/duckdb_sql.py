"""The same queries written as plain SQL for DuckDB, over views named after the tables.

These are independent formulations used by the tests to check the Spark plans:
they share no code with them. Each constant is named for what it computes.
Timestamps come out as UTC wall-clock values without a zone.
"""

from __future__ import annotations

# Characters with the Unicode White_Space property.
_WS = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _norm(expr: str) -> str:
    return f"lower(regexp_replace(regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g'))"


# Distinct messages with text, well-formedness and decoded members, all topics.
DECODED_ALL_CTE = rf"""
dm AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         timezone('UTC', "timestamp") AS ingest_ts, value
  FROM messages
),
txt AS (SELECT *, try(decode(value)) AS t FROM dm),
wf AS (
  SELECT *,
    CASE WHEN t IS NULL THEN false
         WHEN NOT json_valid(t) THEN false
         WHEN json_type(t) <> 'OBJECT' THEN false
         WHEN len(json_keys(t)) = 0 THEN false
         WHEN len(json_keys(t)) <> len(list_distinct(json_keys(t))) THEN false
         WHEN regexp_matches(regexp_replace(t, '"(?:[^"\\]|\\.)*"', '""', 'g'), 'NaN|Infinity|,[ \t\n\r]*[}}\]]') THEN false
         ELSE true END AS well_formed
  FROM txt
),
dec AS (
  SELECT *,
    CASE WHEN well_formed AND json_type(t, '$.part_id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(t, '$.part_id') AS BIGINT) END AS part_id,
    CASE WHEN well_formed AND json_type(t, '$.ts_date') = 'VARCHAR' THEN json_extract_string(t, '$.ts_date') END AS ts_date,
    CASE WHEN well_formed AND json_type(t, '$.ts_time') = 'VARCHAR' THEN json_extract_string(t, '$.ts_time') END AS ts_time,
    CASE WHEN well_formed AND json_type(t, '$.room') = 'VARCHAR' THEN json_extract_string(t, '$.room') END AS room,
    CASE WHEN well_formed AND json_type(t, '$.X') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(t, '$.X') AS INTEGER) END AS x,
    CASE WHEN well_formed AND json_type(t, '$.Y') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(t, '$.Y') AS INTEGER) END AS y,
    CASE WHEN well_formed AND json_type(t, '$.Z') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(t, '$.Z') AS INTEGER) END AS z,
    CASE WHEN well_formed THEN json_type(t, '$.room') END AS room_type,
    CASE WHEN well_formed THEN len(json_keys(t)) + 1 ELSE 0 END AS n_fields,
    coalesce(octet_length(value), 0) AS n_bytes
  FROM wf
)"""

# Validated rows of every distinct message on a tenant topic (reason null = reading).
VALIDATED_CTE = (
    "WITH "
    + DECODED_ALL_CTE
    + rf""",
owners AS (SELECT DISTINCT ON (topic) topic, tenant FROM sensors),
lookup AS (
  SELECT tenant, name_key, arg_min(room, rnk || room) AS canonical FROM (
    SELECT tenant, {_norm('room')} AS name_key, room, '0' AS rnk FROM rooms
    UNION ALL
    SELECT tenant, {_norm('alias')} AS name_key, room, '1' AS rnk FROM room_aliases
  ) GROUP BY tenant, name_key
),
routed AS (SELECT d.*, o.tenant FROM dec d JOIN owners o USING (topic)),
checked AS (
  SELECT r.*, l.canonical,
    CASE WHEN NOT r.well_formed THEN 'malformed'
         WHEN r.part_id IS NULL THEN 'bad_part_id'
         WHEN NOT coalesce(regexp_full_match(r.ts_date, '[0-9]{{8}}')
                           AND try_strptime(r.ts_date, '%Y%m%d') IS NOT NULL
                           AND regexp_full_match(r.ts_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)
              THEN 'bad_time'
         WHEN NOT (CASE WHEN r.room_type = 'VARCHAR' THEN l.canonical IS NOT NULL
                        WHEN r.room_type IS NULL OR r.room_type = 'NULL'
                          THEN coalesce(r.x BETWEEN 0 AND 9 AND r.y BETWEEN 0 AND 9 AND r.z BETWEEN 0 AND 9, false)
                        ELSE false END)
              THEN 'bad_place'
    END AS reason
  FROM routed r LEFT JOIN lookup l ON l.tenant = r.tenant AND l.name_key = {_norm('r.room')}
),
validated AS (
  SELECT topic, "partition", "offset", tenant, ingest_ts,
    CASE WHEN reason IS NULL THEN part_id END AS part_id,
    CASE WHEN reason IS NULL THEN strptime(ts_date || ts_time, '%Y%m%d%H:%M:%S') END AS event_ts,
    CASE WHEN reason IS NULL THEN canonical END AS room,
    CASE WHEN reason IS NULL THEN x END AS x,
    CASE WHEN reason IS NULL THEN y END AS y,
    CASE WHEN reason IS NULL THEN z END AS z,
    reason, value, n_bytes, n_fields, ts_date AS raw_ts_date, ts_time AS raw_ts_time, room AS raw_room
  FROM checked
),
readings AS (SELECT * FROM validated WHERE reason IS NULL),
room_readings AS (SELECT * FROM readings WHERE room IS NOT NULL)
"""
)

REQUIRE_FIELDS_SQL = (
    VALIDATED_CTE
    + """SELECT topic, "partition", "offset", tenant, ingest_ts, part_id, event_ts, room, x, y, z, reason
FROM validated"""
)

DAILY_ROOM_MATRIX_SQL = (
    VALIDATED_CTE
    + """SELECT tenant, strftime(event_ts, '%Y%m%d') AS ts_date, part_id,
  count(*) FILTER (WHERE room = 'lounge') AS lounge,
  count(*) FILTER (WHERE room = 'dining room') AS dining_room,
  count(*) FILTER (WHERE room = 'corridor') AS corridor,
  count(*) FILTER (WHERE room = 'washroom') AS washroom,
  count(*) FILTER (WHERE room = 'garden room') AS garden_room,
  count(*) FILTER (WHERE room = 'chapel') AS chapel
FROM room_readings WHERE tenant = 'alder_house'
GROUP BY ALL"""
)

_ORDER = 'event_ts, ingest_ts, topic, "partition", "offset"'

DROP_MALFORMED_SQL = (
    "WITH "
    + DECODED_ALL_CTE
    + """
SELECT topic, "partition", "offset", ingest_ts AS "timestamp" FROM wf WHERE well_formed"""
)

DECODE_EVENTS_SQL = (
    VALIDATED_CTE
    + """SELECT r.topic, r."partition", r."offset", r.tenant, r.part_id, r.ts_date, r.ts_time, r.room, r.x, r.y, r.z
FROM routed r WHERE r.well_formed"""
)

TOPIC_ROUTE_SQL = VALIDATED_CTE + """SELECT topic, "partition", "offset", ingest_ts, tenant FROM validated"""

COUNT_BY_KEY_SQL = VALIDATED_CTE + "SELECT tenant, part_id, count(*) AS events FROM readings GROUP BY ALL"

DAILY_DISTINCT_ROOMS_SQL = (
    VALIDATED_CTE
    + "SELECT tenant, CAST(event_ts AS DATE) AS event_date, part_id, count(DISTINCT room) AS n_rooms FROM room_readings GROUP BY ALL"
)

ROOM_HOURLY_USAGE_SQL = (
    VALIDATED_CTE
    + """SELECT tenant, room, CAST(hour(event_ts) AS INTEGER) AS hour, count(*) AS visits, count(DISTINCT part_id) AS people
FROM room_readings GROUP BY ALL"""
)

ROOM_POPULARITY_SQL = (
    VALIDATED_CTE
    + """, v AS (SELECT tenant, room, count(*) AS visits FROM room_readings GROUP BY ALL),
all_rooms AS (SELECT DISTINCT tenant, room FROM rooms)
SELECT a.tenant, a.room, coalesce(v.visits, 0) AS visits,
       CAST(dense_rank() OVER (PARTITION BY a.tenant ORDER BY coalesce(v.visits, 0) DESC) AS INTEGER) AS rank
FROM all_rooms a LEFT JOIN v USING (tenant, room)"""
)

ROOM_DAILY_TREND_SQL = (
    VALIDATED_CTE
    + """, cal AS (
  SELECT DISTINCT r.tenant, r.room, CAST(d AS DATE) AS event_date
  FROM rooms r, range(DATE '2026-02-02', DATE '2026-03-02', INTERVAL 1 DAY) t(d)
),
u AS (SELECT tenant, room, CAST(event_ts AS DATE) AS event_date, count(*) AS visits, count(DISTINCT part_id) AS people
      FROM room_readings GROUP BY ALL)
SELECT c.tenant, c.room, c.event_date, coalesce(u.visits, 0) AS visits, coalesce(u.people, 0) AS people,
  coalesce(u.visits, 0) - lag(coalesce(u.visits, 0)) OVER (PARTITION BY c.tenant, c.room ORDER BY c.event_date) AS change
FROM cal c LEFT JOIN u USING (tenant, room, event_date)"""
)

CURRENT_LOCATION_SQL = (
    VALIDATED_CTE
    + f"""SELECT tenant, part_id, arg_max(room, ({_ORDER})) AS room, max(event_ts) AS last_seen
FROM room_readings GROUP BY ALL"""
)

ROOM_ALERT_SQL = (
    VALIDATED_CTE
    + """SELECT r.topic, r."partition", r."offset", r.tenant, r.part_id, r.room, r.event_ts
FROM room_readings r WHERE EXISTS (SELECT 1 FROM rooms w WHERE w.watched AND w.tenant = r.tenant AND w.room = r.room)"""
)

POSITION_HEATMAP_SQL = (
    VALIDATED_CTE
    + """SELECT tenant, CAST(event_ts AS DATE) AS event_date, x, y, z, count(*) AS readings, count(DISTINCT part_id) AS people
FROM readings WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL GROUP BY ALL"""
)

LIKELY_ROOM_SQL = (
    VALIDATED_CTE
    + """, c AS (SELECT tenant, part_id, CAST(hour(event_ts) AS INTEGER) AS hour, room, count(*) AS c FROM room_readings GROUP BY ALL),
ranked AS (SELECT *, sum(c) OVER (PARTITION BY tenant, part_id, hour) AS n,
                  row_number() OVER (PARTITION BY tenant, part_id, hour ORDER BY c DESC, room) AS rn FROM c)
SELECT tenant, part_id, hour, n, room, c / n AS probability FROM ranked WHERE rn = 1"""
)

ROUTINE_CHANGE_SQL = (
    VALIDATED_CTE
    + f""", past AS (
  SELECT DISTINCT h.tenant, h.part_id, strptime(h.ts_date || h.ts_time, '%Y%m%d%H:%M:%S') AS event_ts, l.canonical AS room
  FROM room_history h JOIN lookup l ON l.tenant = h.tenant AND l.name_key = {_norm('h.room')}
  WHERE h.part_id IS NOT NULL AND regexp_full_match(h.ts_date, '[0-9]{{8}}') AND try_strptime(h.ts_date, '%Y%m%d') IS NOT NULL
    AND regexp_full_match(h.ts_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
weeks AS (
  SELECT tenant, part_id, CAST(date_trunc('week', event_ts) AS DATE) AS week_start, count(*) AS readings
  FROM room_readings SEMI JOIN past USING (tenant, part_id) GROUP BY ALL
),
used AS (SELECT tenant, part_id, CAST(date_trunc('week', event_ts) AS DATE) AS week_start, room, count(*) AS n FROM room_readings GROUP BY ALL),
habits AS (SELECT tenant, part_id, room, count(*) AS n, sum(count(*)) OVER (PARTITION BY tenant, part_id) AS total FROM past GROUP BY tenant, part_id, room),
places AS (SELECT tenant, part_id, room FROM used UNION SELECT tenant, part_id, room FROM habits),
shares AS (
  SELECT w.*, p.room, coalesce(u.n, 0) * t.total - coalesce(h.n, 0) * w.readings AS grown, w.readings * t.total AS whole
  FROM weeks w JOIN places p USING (tenant, part_id)
  JOIN (SELECT DISTINCT tenant, part_id, total FROM habits) t USING (tenant, part_id)
  LEFT JOIN used u USING (tenant, part_id, week_start, room) LEFT JOIN habits h USING (tenant, part_id, room)
)
SELECT tenant, part_id, week_start, readings, sum(abs(grown)) / any_value(whole) / 2 AS change,
       (array_agg(room ORDER BY grown DESC, room) FILTER (grown > 0))[1] AS more_in
FROM shares GROUP BY tenant, part_id, week_start, readings"""
)

_STAYS = f""", stays AS (
  SELECT *, lead(event_ts) OVER (PARTITION BY tenant, part_id ORDER BY {_ORDER}) AS left_ts,
            lag(room) OVER (PARTITION BY tenant, part_id ORDER BY {_ORDER}) AS prev_room
  FROM room_readings
)"""

DWELL_PROFILE_SQL = (
    VALIDATED_CTE
    + _STAYS
    + """, pieces AS (
  SELECT tenant, part_id, room, event_ts, left_ts, CAST(d AS DATE) AS event_date
  FROM stays, range(CAST(CAST(event_ts AS DATE) AS TIMESTAMP), CAST(CAST(left_ts AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE left_ts IS NOT NULL
)
SELECT tenant, event_date, part_id, room,
  CAST(sum(epoch(least(left_ts, CAST(event_date AS TIMESTAMP) + INTERVAL 1 DAY)) - epoch(greatest(event_ts, CAST(event_date AS TIMESTAMP)))) AS BIGINT) AS seconds
FROM pieces GROUP BY ALL HAVING seconds > 0"""
)

ROOM_TRANSITIONS_SQL = (
    VALIDATED_CTE
    + f""", d AS (
  SELECT *, lag(room) OVER (PARTITION BY tenant, part_id, CAST(event_ts AS DATE) ORDER BY {_ORDER}) AS prev_room
  FROM room_readings
)
SELECT tenant, CAST(event_ts AS DATE) AS event_date, part_id, prev_room AS from_room, room AS to_room, count(*) AS moves
FROM d WHERE prev_room IS NOT NULL AND prev_room <> room GROUP BY ALL"""
)

ROOM_VISITS_SQL = (
    VALIDATED_CTE
    + _STAYS
    + f""", runs AS (
  SELECT *, sum(CASE WHEN prev_room IS NULL OR prev_room <> room THEN 1 ELSE 0 END)
              OVER (PARTITION BY tenant, part_id ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING) AS visit_no
  FROM stays
)
SELECT tenant, part_id, visit_no, any_value(room) AS room, min(event_ts) AS entry_ts,
       arg_max_null(left_ts, ({_ORDER})) AS exit_ts, count(*) AS readings
FROM runs GROUP BY tenant, part_id, visit_no"""
)

_OCCUPANCY = (
    _STAYS
    + """, deltas AS (
  SELECT tenant, room, event_ts AS ts, 1 AS delta FROM stays
  UNION ALL SELECT tenant, room, left_ts AS ts, -1 AS delta FROM stays WHERE left_ts IS NOT NULL
),
net AS (SELECT tenant, room, ts, sum(delta) AS net FROM deltas GROUP BY ALL),
occupancy AS (
  SELECT tenant, room, ts, CAST(sum(net) OVER (PARTITION BY tenant, room ORDER BY ts ROWS UNBOUNDED PRECEDING) AS BIGINT) AS people
  FROM net
)"""
)

ROOM_OCCUPANCY_SQL = VALIDATED_CTE + _OCCUPANCY + "SELECT tenant, room, ts, people FROM occupancy"

OVERCROWDING_ALERT_SQL = (
    VALIDATED_CTE
    + _OCCUPANCY
    + """SELECT o.tenant, o.room, o.ts, o.people, r.capacity FROM occupancy o JOIN rooms r USING (tenant, room)
WHERE o.people > r.capacity"""
)

ROOM_PEAK_OCCUPANCY_SQL = (
    VALIDATED_CTE
    + _OCCUPANCY
    + """, g AS (SELECT tenant, room, CAST(ts AS DATE) AS event_date, max(people) AS peak,
                 arg_min(ts, (-people, ts)) AS peak_at FROM occupancy GROUP BY ALL)
SELECT g.tenant, g.room, g.event_date, g.peak, g.peak_at, coalesce(g.peak > r.capacity, false) AS over_capacity
FROM g LEFT JOIN rooms r USING (tenant, room)"""
)

SENSOR_SILENCE_SQL = (
    VALIDATED_CTE
    + """, s AS (
  SELECT tenant, topic, event_ts AS silent_from,
         lead(event_ts) OVER (PARTITION BY tenant, topic ORDER BY event_ts, ingest_ts, "partition", "offset") AS silent_until
  FROM readings
),
gaps AS (SELECT * FROM s WHERE silent_until IS NOT NULL AND epoch(silent_until) - epoch(silent_from) > 86400),
tail AS (SELECT tenant, topic, max(event_ts) AS silent_from, TIMESTAMP '2026-03-02 00:00:00' AS silent_until FROM readings GROUP BY ALL)
SELECT tenant, topic, silent_from, silent_until, CAST(epoch(silent_until) - epoch(silent_from) AS BIGINT) AS silent_seconds
FROM (SELECT * FROM gaps UNION ALL SELECT * FROM tail WHERE epoch(silent_until) - epoch(silent_from) > 86400)"""
)

_PERIODS = """, periods AS (
  SELECT v.tenant, to_timestamp(floor(epoch(v.ingest_ts) / t.report_period_s) * t.report_period_s) AT TIME ZONE 'UTC' AS period_start,
         t.report_period_s, t.scale_out_below, t.scale_in_at,
         count(*) AS messages, sum(v.n_fields) AS period_fields, sum(v.n_bytes) AS period_bytes
  FROM validated v JOIN tenants t USING (tenant) GROUP BY ALL
)"""

INGEST_REPORT_SQL = (
    VALIDATED_CTE
    + _PERIODS
    + """SELECT tenant, period_start, messages,
  CAST(sum(period_fields) OVER (PARTITION BY tenant ORDER BY period_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_size,
  CAST(period_bytes AS BIGINT) AS period_bytes,
  report_period_s / messages AS average_ingestion_time, messages / report_period_s AS rate,
  CASE WHEN messages < scale_out_below THEN 'scale_out' WHEN messages >= scale_in_at THEN 'scale_in' ELSE 'hold' END AS advice
FROM periods"""
)

INGEST_MESSAGE_COUNT_SQL = VALIDATED_CTE + _PERIODS + "SELECT tenant, period_start, messages FROM periods"

LOAD_ADVICE_SQL = (
    VALIDATED_CTE
    + _PERIODS
    + """SELECT tenant, period_start, messages,
  CASE WHEN messages < scale_out_below THEN 'scale_out' WHEN messages >= scale_in_at THEN 'scale_in' ELSE 'hold' END AS advice
FROM periods"""
)

EVENT_LATENCY_SQL = (
    VALIDATED_CTE
    + """, d AS (SELECT *, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS delay FROM readings)
SELECT tenant, topic, count(*) AS n, min(delay) AS min_s, avg(delay) AS mean_s, max(delay) AS max_s FROM d GROUP BY ALL"""
)

LATE_EVENT_AUDIT_SQL = (
    VALIDATED_CTE
    + """, d AS (SELECT *, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS delay FROM readings)
SELECT tenant, CAST(ingest_ts AS DATE) AS ingest_date, count(*) AS readings,
  count(*) FILTER (WHERE delay > 300) AS late, count(*) FILTER (WHERE delay < 0) AS early, max(delay) AS max_delay_s
FROM d GROUP BY ALL"""
)

SENSOR_HEALTH_SQL = (
    VALIDATED_CTE
    + """, p AS (SELECT topic, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS readings,
                 count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
          FROM validated GROUP BY ALL)
SELECT s.topic, s.tenant, s.part_id, coalesce(p.messages, 0) AS messages, coalesce(p.readings, 0) AS readings,
       coalesce(p.rejected, 0) AS rejected, p.first_seen, p.last_seen, p.rejected / p.messages AS rejected_share
FROM sensors s LEFT JOIN p USING (topic)"""
)

TENANT_DAILY_SUMMARY_SQL = (
    VALIDATED_CTE
    + """SELECT tenant, CAST(ingest_ts AS DATE) AS ingest_date, count(*) AS messages,
  count(*) FILTER (WHERE reason IS NULL) AS readings, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
  count(DISTINCT part_id) FILTER (WHERE reason IS NULL) AS people,
  count(DISTINCT room) FILTER (WHERE reason IS NULL) AS rooms_used, CAST(sum(n_bytes) AS BIGINT) AS bytes
FROM validated GROUP BY ALL"""
)

RECORD_RECONCILIATION_SQL = (
    VALIDATED_CTE
    + """, rec AS (SELECT store, topic, "partition", "offset", count(*) AS copies FROM store_receipts GROUP BY ALL),
m AS (SELECT tenant, topic, "partition", "offset", coalesce(reason <> 'malformed', true) AS ok, 'stream_' || tenant AS store FROM validated)
SELECT o.tenant, o.topic,
  (SELECT count(*) FROM m WHERE m.topic = o.topic AND m.ok) AS received,
  (SELECT count(*) FROM m JOIN rec USING (store, topic, "partition", "offset") WHERE m.topic = o.topic AND m.ok) AS written,
  (SELECT count(*) FROM m WHERE m.topic = o.topic AND m.ok) -
  (SELECT count(*) FROM m JOIN rec USING (store, topic, "partition", "offset") WHERE m.topic = o.topic AND m.ok) AS missed,
  coalesce((SELECT sum(copies - 1) FROM m JOIN rec USING (store, topic, "partition", "offset") WHERE m.topic = o.topic AND m.ok), 0) AS extra_copies,
  coalesce((SELECT sum(copies) FROM rec WHERE rec.topic = o.topic AND NOT EXISTS (
     SELECT 1 FROM m WHERE m.ok AND m.store = rec.store AND m.topic = rec.topic AND m."partition" = rec."partition" AND m."offset" = rec."offset")), 0) AS stray
FROM owners o WHERE EXISTS (SELECT 1 FROM m WHERE m.topic = o.topic)"""
)

STORE_COMPACTION_SQL = """SELECT store, topic, "partition", "offset", count(*) AS copies,
  timezone('UTC', min(stored_at)) AS first_stored_at, timezone('UTC', max(stored_at)) AS last_stored_at,
  arg_min(consumer, (stored_at, consumer)) AS first_consumer
FROM store_receipts GROUP BY ALL"""

UNKNOWN_TOPIC_REPORT_SQL = """SELECT topic, count(*) AS messages, timezone('UTC', min("timestamp")) AS first_ts,
  timezone('UTC', max("timestamp")) AS last_ts, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages) m
WHERE topic NOT IN (SELECT topic FROM sensors) GROUP BY topic"""

DUPLICATE_DELIVERY_AUDIT_SQL = """SELECT topic, "partition", sum(c) AS "rows", count(*) AS distinct_messages,
  sum(c) - count(*) AS redelivered, max(c) AS max_copies
FROM (SELECT topic, "partition", "offset", count(*) AS c FROM messages GROUP BY ALL) GROUP BY ALL"""

FILE_MANIFEST_SQL = """SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS name,
  tenant, size_bytes,
  suffix(regexp_extract(path, '([^/]*)$', 1), '.csv') AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.') AS candidate
FROM landing_files"""

_ADMISSION = """WITH m AS (""" + FILE_MANIFEST_SQL + """),
c AS (SELECT m.*, t.max_files, t.max_file_bytes FROM m JOIN tenants t USING (tenant) WHERE candidate),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY folder ORDER BY path) AS INTEGER) AS rank FROM c),
a AS (SELECT *, rank <= max_files AS examined,
        CASE WHEN rank > max_files THEN 'SKIPPED' WHEN size_bytes <= max_file_bytes THEN 'SUCCESS' ELSE 'FAILED' END AS status FROM r)
"""

FILE_COUNT_QUOTA_SQL = _ADMISSION + "SELECT path, tenant, folder, rank, examined FROM a"

FILE_SIZE_FILTER_SQL = _ADMISSION + "SELECT path, tenant, size_bytes FROM c WHERE size_bytes <= max_file_bytes"

ADMISSION_SUMMARY_SQL = (
    _ADMISSION
    + """SELECT folder, tenant, count(*) AS candidates, count(*) FILTER (WHERE status = 'SUCCESS') AS success,
  count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'SKIPPED') AS skipped,
  CAST(coalesce(sum(size_bytes) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS admitted_bytes
FROM a GROUP BY ALL"""
)

STREAM_PREVIEW_SQL = (
    VALIDATED_CTE
    + """SELECT tenant, CAST(rank AS INTEGER) AS rank, topic, "partition", "offset", ingest_ts, part_id, event_ts, room FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY ingest_ts, topic, "partition", "offset") AS rank FROM readings)
WHERE rank <= 10"""
)

SLIDING_WINDOW_SQL = (
    VALIDATED_CTE
    + """SELECT r.tenant, r.topic, r."partition", r."offset", r.ingest_ts, r.part_id, r.event_ts, r.room
FROM readings r JOIN tenants t USING (tenant)
WHERE r.ingest_ts > TIMESTAMP '2026-02-20 12:00:00' - t.window_hours * INTERVAL 1 HOUR
  AND r.ingest_ts <= TIMESTAMP '2026-02-20 12:00:00'"""
)

TENANT_WINDOW_COUNTS_SQL = (
    VALIDATED_CTE
    + """, w AS (SELECT r.tenant, to_timestamp(floor(epoch(r.event_ts) / (t.window_hours * 3600)) * t.window_hours * 3600) AT TIME ZONE 'UTC' AS window_start,
              t.window_hours FROM readings r JOIN tenants t USING (tenant))
SELECT tenant, window_start, window_start + window_hours * INTERVAL 1 HOUR AS window_end, count(*) AS events FROM w GROUP BY ALL"""
)

WINDOW_DISTINCT_ROOMS_SQL = (
    VALIDATED_CTE
    + """, w AS (SELECT r.*, to_timestamp(floor(epoch(r.event_ts) / (t.window_hours * 3600)) * t.window_hours * 3600) AT TIME ZONE 'UTC' AS window_start
              FROM room_readings r JOIN tenants t USING (tenant))
SELECT tenant, window_start, part_id, count(DISTINCT room) AS n_rooms FROM w GROUP BY ALL"""
)

ROOM_TRANSITION_MATRIX_SQL = (
    VALIDATED_CTE
    + f""", d AS (
  SELECT *, lag(room) OVER (PARTITION BY tenant, part_id, CAST(event_ts AS DATE) ORDER BY {_ORDER}) AS prev_room
  FROM room_readings
),
mv AS (SELECT tenant, prev_room AS from_room, room AS to_room, count(*) AS moves
       FROM d WHERE prev_room IS NOT NULL AND prev_room <> room GROUP BY ALL)
SELECT tenant, from_room, to_room, moves, moves / sum(moves) OVER (PARTITION BY tenant, from_room) AS probability FROM mv"""
)

MESSAGE_QUARANTINE_SQL = (
    VALIDATED_CTE
    + """SELECT topic, "partition", "offset", tenant, ingest_ts, reason, value FROM validated WHERE reason IS NOT NULL"""
)

PROJECT_SENSOR_SQL = (
    VALIDATED_CTE
    + """SELECT topic, "partition", "offset", part_id, ts_time, ts_date, room FROM routed WHERE well_formed"""
)

PARSE_EVENT_TIME_SQL = (
    VALIDATED_CTE
    + """SELECT topic, "partition", "offset",
  CASE WHEN regexp_full_match(ts_date, '[0-9]{8}') AND try_strptime(ts_date, '%Y%m%d') IS NOT NULL
        AND regexp_full_match(ts_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
       THEN strptime(ts_date || ts_time, '%Y%m%d%H:%M:%S') END AS event_ts
FROM routed WHERE well_formed"""
)

FORMAT_EVENT_TIME_SQL = (
    VALIDATED_CTE
    + """SELECT topic, "partition", "offset", strftime(event_ts, '%Y%m%d') AS ts_date, strftime(event_ts, '%H:%M:%S') AS ts_time
FROM readings"""
)

TENANT_TRANSFORM_SQL = (
    VALIDATED_CTE
    + f"""SELECT DISTINCT r.tenant, r.room AS raw_room, l.canonical AS room
FROM routed r LEFT JOIN lookup l ON l.tenant = r.tenant AND l.name_key = {_norm('r.room')}
WHERE r.well_formed AND r.room IS NOT NULL"""
)

_STREAM_ROWS = """SELECT tenant, topic, "partition", "offset", ingest_ts, part_id, event_ts, room, x, y, z FROM readings"""
STREAM_INGEST_SQL = VALIDATED_CTE + _STREAM_ROWS
EXACTLY_ONCE_INGEST_SQL = VALIDATED_CTE + _STREAM_ROWS

STREAM_APPEND_SQL = (
    VALIDATED_CTE
    + """SELECT tenant, topic, "partition", "offset", ingest_ts, CAST(ingest_ts AS DATE) AS ingest_date,
  part_id, ts_date, ts_time, room, x, y, z FROM routed WHERE well_formed"""
)

STORE_DAY_REWRITE_SQL = (
    VALIDATED_CTE
    + """SELECT tenant, CAST(event_ts AS DATE) AS event_date, topic, "partition", "offset", ingest_ts, part_id, event_ts, room, x, y, z
FROM readings WHERE CAST(event_ts AS DATE) = DATE '2026-02-10'"""
)

MULTI_TOPIC_STREAM_SQL = """SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
  timezone('UTC', "timestamp") AS "timestamp", key, value
FROM messages WHERE topic IN (SELECT topic FROM sensors)"""

TOPIC_SUBSCRIBE_SQL = """WITH busiest AS (
  SELECT topic FROM messages GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 1
)
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
  timezone('UTC', "timestamp") AS "timestamp", key, value
FROM messages WHERE topic = (SELECT topic FROM busiest)"""

LOCATION_STATE_UPSERT_SQL = CURRENT_LOCATION_SQL

LIVE_ROOM_HEADCOUNT_SQL = (
    VALIDATED_CTE
    + f""", cur AS (SELECT tenant, part_id, arg_max(room, ({_ORDER})) AS room FROM room_readings GROUP BY ALL)
SELECT r.tenant, r.room, count(c.part_id) AS people
FROM (SELECT DISTINCT tenant, room FROM rooms) r LEFT JOIN cur c USING (tenant, room) GROUP BY ALL"""
)

RESULTS_STORE_SQL = (
    VALIDATED_CTE
    + """SELECT tenant, CAST(event_ts AS DATE) AS event_date, part_id, room, count(*) AS visits FROM room_readings GROUP BY ALL"""
)

RESULTS_FEED_SQL = (
    VALIDATED_CTE
    + """, w AS (SELECT r.tenant, to_timestamp(floor(epoch(r.event_ts) / (t.window_hours * 3600)) * t.window_hours * 3600) AT TIME ZONE 'UTC' AS window_start,
              t.window_hours FROM readings r JOIN tenants t USING (tenant))
SELECT 'results-' || tenant AS topic, tenant, window_start, window_start + window_hours * INTERVAL 1 HOUR AS window_end, count(*) AS events
FROM w GROUP BY ALL"""
)

INGEST_TOTAL_SIZE_SQL = (
    VALIDATED_CTE
    + _PERIODS
    + """SELECT tenant, period_start, CAST(period_fields AS BIGINT) AS period_fields,
  CAST(sum(period_fields) OVER (PARTITION BY tenant ORDER BY period_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_size,
  CAST(period_bytes AS BIGINT) AS period_bytes
FROM periods"""
)

INGEST_AVG_TIME_SQL = (
    VALIDATED_CTE
    + _PERIODS
    + "SELECT tenant, period_start, report_period_s / messages AS average_ingestion_time, messages / report_period_s AS rate FROM periods"
)

KEYED_SPLIT_SQL = (
    VALIDATED_CTE
    + """SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset,
  tenant || '.' || CAST(part_id AS VARCHAR) AS out_topic, CAST(part_id AS VARCHAR) AS "key"
FROM readings"""
)

COUNT_MALFORMED_PER_TOPIC_SQL = (
    "WITH "
    + DECODED_ALL_CTE
    + """
SELECT topic, count(*) FILTER (WHERE NOT well_formed) AS dropped, count(*) AS messages FROM wf GROUP BY topic"""
)

SENSOR_LINES_CTE = (
    _ADMISSION
    + r""", files AS (
  SELECT a.path, a.tenant, a.status, l.content FROM a JOIN landing_files l USING (path)
),
txt AS (
  SELECT path, tenant, status,
    list_filter(string_split_regex(regexp_replace(decode(content), '^\x{FEFF}', ''), '\r?\n'), lambda x: x <> '') AS lines
  FROM files
),
parsed AS (
  SELECT path AS source_path, tenant, status,
    list_transform(regexp_extract_all(',' || lines[1], ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND suffix(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS header,
    unnest(range(2, len(lines) + 1)) AS pos, lines
  FROM txt WHERE len(lines) >= 2
),
fields AS (
  SELECT source_path, tenant, status, header, CAST(pos - 1 AS BIGINT) AS line_no,
    list_transform(regexp_extract_all(',' || lines[pos], ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND suffix(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS flds
  FROM parsed
),
scanned AS (
  SELECT source_path, tenant, status, line_no,
    CASE WHEN list_position(header, 'part_id') > 0 THEN flds[list_position(header, 'part_id')] END AS part_id,
    CASE WHEN list_position(header, 'ts_date') > 0 THEN flds[list_position(header, 'ts_date')] END AS ts_date,
    CASE WHEN list_position(header, 'ts_time') > 0 THEN flds[list_position(header, 'ts_time')] END AS ts_time,
    CASE WHEN list_position(header, 'room') > 0 THEN flds[list_position(header, 'room')] END AS room,
    CASE WHEN list_position(header, 'X') > 0 THEN flds[list_position(header, 'X')] END AS "X",
    CASE WHEN list_position(header, 'Y') > 0 THEN flds[list_position(header, 'Y')] END AS "Y",
    CASE WHEN list_position(header, 'Z') > 0 THEN flds[list_position(header, 'Z')] END AS "Z",
    CASE WHEN list_position(header, 'battery') > 0 THEN flds[list_position(header, 'battery')] END AS battery
  FROM fields
)
"""
)

CSV_SCAN_SQL = (
    SENSOR_LINES_CTE
    + """SELECT source_path, line_no, part_id, ts_date, ts_time, room, "X", "Y", "Z" FROM scanned WHERE status = 'SUCCESS'"""
)

UNION_BY_NAME_SQL = (
    SENSOR_LINES_CTE
    + """SELECT source_path, line_no, part_id, ts_date, ts_time, room, "X", "Y", "Z", battery FROM scanned"""
)

TENANT_ROUTE_SQL = (
    SENSOR_LINES_CTE
    + """SELECT source_path, line_no, tenant, 'batch_' || tenant AS store FROM scanned WHERE status = 'SUCCESS'"""
)

_CSV_CHECKED = (
    SENSOR_LINES_CTE.replace("WITH m AS (", "WITH m AS (", 1)
    + rf""", lookup AS (
  SELECT tenant, name_key, arg_min(room, rnk || room) AS canonical FROM (
    SELECT tenant, {_norm('room')} AS name_key, room, '0' AS rnk FROM rooms
    UNION ALL
    SELECT tenant, {_norm('alias')} AS name_key, room, '1' AS rnk FROM room_aliases
  ) GROUP BY tenant, name_key
),
checked AS (
  SELECT s.*, l.canonical,
    coalesce(s.room IS NOT NULL AND s.room <> '', false) AS has_room,
    CASE WHEN regexp_full_match(s.part_id, '-?[0-9]+') THEN try_cast(s.part_id AS BIGINT) END AS pid,
    CASE
      WHEN (CASE WHEN regexp_full_match(s.part_id, '-?[0-9]+') THEN try_cast(s.part_id AS BIGINT) END) IS NULL THEN 'bad_part_id'
      WHEN NOT coalesce(regexp_full_match(s.ts_date, '[0-9]{{8}}') AND try_strptime(s.ts_date, '%Y%m%d') IS NOT NULL
                        AND regexp_full_match(s.ts_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) THEN 'bad_time'
      WHEN coalesce(s.room IS NOT NULL AND s.room <> '', false) AND l.canonical IS NULL THEN 'bad_place'
      WHEN NOT coalesce(s.room IS NOT NULL AND s.room <> '', false)
           AND NOT coalesce(regexp_full_match(s."X", '[0-9]') AND regexp_full_match(s."Y", '[0-9]') AND regexp_full_match(s."Z", '[0-9]'), false)
        THEN 'bad_place'
    END AS reason
  FROM scanned s LEFT JOIN lookup l ON l.tenant = s.tenant AND l.name_key = {_norm('s.room')}
  WHERE s.status = 'SUCCESS'
)
"""
)

CSV_REJECT_ROWS_SQL = _CSV_CHECKED + "SELECT source_path, line_no, tenant, reason FROM checked WHERE reason IS NOT NULL"

BATCH_INGEST_SQL = (
    _CSV_CHECKED
    + """SELECT tenant, source_path, line_no, pid AS part_id, strptime(ts_date || ts_time, '%Y%m%d%H:%M:%S') AS event_ts,
  CAST(strptime(ts_date || ts_time, '%Y%m%d%H:%M:%S') AS DATE) AS event_date,
  CASE WHEN has_room THEN canonical END AS room,
  CASE WHEN NOT has_room THEN CAST("X" AS INTEGER) END AS x,
  CASE WHEN NOT has_room THEN CAST("Y" AS INTEGER) END AS y,
  CASE WHEN NOT has_room THEN CAST("Z" AS INTEGER) END AS z
FROM checked WHERE reason IS NULL"""
)

BULK_APPEND_SQL = (
    _CSV_CHECKED
    + """SELECT 'batch_' || tenant AS store, tenant, CAST(strptime(ts_date || ts_time, '%Y%m%d%H:%M:%S') AS DATE) AS event_date,
  source_path, line_no, pid AS part_id, strptime(ts_date || ts_time, '%Y%m%d%H:%M:%S') AS event_ts,
  CASE WHEN has_room THEN canonical END AS room,
  CASE WHEN NOT has_room THEN CAST("X" AS INTEGER) END AS x,
  CASE WHEN NOT has_room THEN CAST("Y" AS INTEGER) END AS y,
  CASE WHEN NOT has_room THEN CAST("Z" AS INTEGER) END AS z
FROM checked WHERE reason IS NULL"""
)

STREAM_ANALYTICS_SQL = (
    VALIDATED_CTE
    + """, latest AS (SELECT tenant, max(ingest_ts) AS t FROM validated GROUP BY tenant)
SELECT r.tenant, r.topic, r."partition", r."offset", r.ingest_ts, r.part_id, r.event_ts, r.room, r.x, r.y, r.z
FROM readings r JOIN latest l USING (tenant) JOIN tenants c USING (tenant)
WHERE r.ingest_ts > l.t - c.window_hours * INTERVAL 1 HOUR AND r.ingest_ts <= l.t"""
)

HISTORY_CSV_EXPORT_SQL = (
    VALIDATED_CTE
    + """SELECT tenant, part_id, strftime(event_ts, '%Y%m%d') AS ts_date, strftime(event_ts, '%H:%M:%S') AS ts_time, room
FROM room_readings"""
)
