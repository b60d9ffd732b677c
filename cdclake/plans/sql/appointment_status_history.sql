-- Each status an appointment held and the interval it held it.
WITH cur_appointments_msgs AS (
    SELECT key, value, "partition", "offset" FROM change_log
    WHERE topic = 'clinic.public.appointments' AND value IS NOT NULL
),
cur_appointments_folded AS (
    SELECT key, value, min("partition") AS "partition", arg_min("offset", ("partition", "offset")) AS "offset"
    FROM cur_appointments_msgs GROUP BY key, value
),
cur_appointments_text AS (
    SELECT "partition", "offset", try(decode(key)) AS k, try(decode(value)) AS v FROM cur_appointments_folded
),
cur_appointments_objects AS (
    SELECT "partition", "offset",
           CASE WHEN k IS NOT NULL AND json_valid(k) THEN k END AS k,
           CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS v
    FROM cur_appointments_text
),
cur_appointments_env AS (
    SELECT "partition", "offset",
           CASE WHEN k IS NOT NULL AND json_type(k) = 'OBJECT' THEN CASE WHEN json_type(k, '$.appointment_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(k, '$.appointment_id') AS BIGINT) END END AS key_id,
           CASE WHEN json_type(v, '$.op') = 'VARCHAR' THEN json_extract_string(v, '$.op') END AS op,
           CASE WHEN json_type(v, '$.after') = 'OBJECT' THEN json_extract(v, '$.after') END AS img,
           CASE WHEN json_type(v, '$.source') = 'OBJECT' THEN CASE WHEN json_type(v, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.source.ts_ms') AS BIGINT) END END AS source_ts_ms
    FROM cur_appointments_objects WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
),
cur_appointments_events AS (
    SELECT key_id, "partition", "offset", op, source_ts_ms,
           CASE WHEN json_type(img, '$.appointment_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.appointment_id') AS BIGINT) END AS appointment_id,
           CASE WHEN json_type(img, '$.patient_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.patient_id') AS BIGINT) END AS patient_id,
           CASE WHEN json_type(img, '$.doctor_name') = 'VARCHAR' THEN json_extract_string(img, '$.doctor_name') WHEN json_type(img, '$.doctor_name') NOT IN ('NULL') THEN CAST(json_extract(img, '$.doctor_name') AS VARCHAR) END AS doctor_name,
           CASE WHEN json_type(img, '$.department') = 'VARCHAR' THEN json_extract_string(img, '$.department') WHEN json_type(img, '$.department') NOT IN ('NULL') THEN CAST(json_extract(img, '$.department') AS VARCHAR) END AS department,
           CASE WHEN json_type(img, '$.scheduled_at') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.scheduled_at') AS BIGINT) END AS scheduled_at,
           CASE WHEN json_type(img, '$.status') = 'VARCHAR' THEN json_extract_string(img, '$.status') WHEN json_type(img, '$.status') NOT IN ('NULL') THEN CAST(json_extract(img, '$.status') AS VARCHAR) END AS status,
           CASE WHEN json_type(img, '$.notes') = 'VARCHAR' THEN json_extract_string(img, '$.notes') WHEN json_type(img, '$.notes') NOT IN ('NULL') THEN CAST(json_extract(img, '$.notes') AS VARCHAR) END AS notes
    FROM cur_appointments_env
    WHERE key_id IS NOT NULL AND op IN ('r', 'c', 'u', 'd') AND (op = 'd' OR img IS NOT NULL)
),
cur_appointments_latest AS (
    SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY "offset" DESC, "partition" DESC) AS rn FROM cur_appointments_events
),
cur_appointments AS (
    SELECT key_id AS appointment_id, patient_id AS patient_id, doctor_name AS doctor_name, department AS department, make_timestamp(scheduled_at) AS scheduled_at, status AS status, notes AS notes
    FROM cur_appointments_latest WHERE rn = 1 AND op <> 'd'
),
ordered AS (
    SELECT key_id, op, source_ts_ms, "offset", "partition", status,
           lag(op) OVER w AS prev_op, lag(status) OVER w AS prev_status, lag(key_id) OVER w AS prev_key
    FROM cur_appointments_events WHERE source_ts_ms IS NOT NULL
    WINDOW w AS (PARTITION BY key_id ORDER BY source_ts_ms, "offset", "partition")
),
marked AS (
    SELECT *, (prev_key IS NULL OR prev_op = 'd' OR (op IN ('r', 'c', 'u') AND status IS DISTINCT FROM prev_status)) AS starts
    FROM ordered
),
bounds AS (
    SELECT key_id, op, source_ts_ms, status, starts,
           lead(source_ts_ms) OVER w AS next_ts, lead(starts) OVER w AS next_starts, lead(status) OVER w AS next_status
    FROM marked WHERE starts OR op = 'd'
    WINDOW w AS (PARTITION BY key_id ORDER BY source_ts_ms, "offset", "partition")
)
SELECT key_id AS appointment_id, status, make_timestamp(source_ts_ms * 1000) AS valid_from, make_timestamp(next_ts * 1000) AS valid_to
FROM bounds WHERE starts
