-- Abnormal lab results per department of their current appointment.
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
cur_labs_msgs AS (
    SELECT key, value, "partition", "offset" FROM change_log
    WHERE topic = 'clinic.public.lab_results' AND value IS NOT NULL
),
cur_labs_folded AS (
    SELECT key, value, min("partition") AS "partition", arg_min("offset", ("partition", "offset")) AS "offset"
    FROM cur_labs_msgs GROUP BY key, value
),
cur_labs_text AS (
    SELECT "partition", "offset", try(decode(key)) AS k, try(decode(value)) AS v FROM cur_labs_folded
),
cur_labs_objects AS (
    SELECT "partition", "offset",
           CASE WHEN k IS NOT NULL AND json_valid(k) THEN k END AS k,
           CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS v
    FROM cur_labs_text
),
cur_labs_env AS (
    SELECT "partition", "offset",
           CASE WHEN k IS NOT NULL AND json_type(k) = 'OBJECT' THEN CASE WHEN json_type(k, '$.result_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(k, '$.result_id') AS BIGINT) END END AS key_id,
           CASE WHEN json_type(v, '$.op') = 'VARCHAR' THEN json_extract_string(v, '$.op') END AS op,
           CASE WHEN json_type(v, '$.after') = 'OBJECT' THEN json_extract(v, '$.after') END AS img,
           CASE WHEN json_type(v, '$.source') = 'OBJECT' THEN CASE WHEN json_type(v, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.source.ts_ms') AS BIGINT) END END AS source_ts_ms
    FROM cur_labs_objects WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
),
cur_labs_events AS (
    SELECT key_id, "partition", "offset", op, source_ts_ms,
           CASE WHEN json_type(img, '$.result_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.result_id') AS BIGINT) END AS result_id,
           CASE WHEN json_type(img, '$.patient_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.patient_id') AS BIGINT) END AS patient_id,
           CASE WHEN json_type(img, '$.appointment_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.appointment_id') AS BIGINT) END AS appointment_id,
           CASE WHEN json_type(img, '$.test_name') = 'VARCHAR' THEN json_extract_string(img, '$.test_name') WHEN json_type(img, '$.test_name') NOT IN ('NULL') THEN CAST(json_extract(img, '$.test_name') AS VARCHAR) END AS test_name,
           CASE WHEN json_type(img, '$.result_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(img, '$.result_value') AS DOUBLE) END AS result_value,
           CASE WHEN json_type(img, '$.unit') = 'VARCHAR' THEN json_extract_string(img, '$.unit') WHEN json_type(img, '$.unit') NOT IN ('NULL') THEN CAST(json_extract(img, '$.unit') AS VARCHAR) END AS unit,
           CASE WHEN json_type(img, '$.reference_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(img, '$.reference_min') AS DOUBLE) END AS reference_min,
           CASE WHEN json_type(img, '$.reference_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(img, '$.reference_max') AS DOUBLE) END AS reference_max,
           CASE WHEN json_type(img, '$.is_abnormal') = 'BOOLEAN' THEN json_extract_string(img, '$.is_abnormal') = 'true' END AS is_abnormal,
           CASE WHEN json_type(img, '$.recorded_at') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.recorded_at') AS BIGINT) END AS recorded_at
    FROM cur_labs_env
    WHERE key_id IS NOT NULL AND op IN ('r', 'c', 'u', 'd') AND (op = 'd' OR img IS NOT NULL)
),
cur_labs_latest AS (
    SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY "offset" DESC, "partition" DESC) AS rn FROM cur_labs_events
),
cur_labs AS (
    SELECT key_id AS result_id, patient_id AS patient_id, appointment_id AS appointment_id, test_name AS test_name, result_value AS result_value, unit AS unit, reference_min AS reference_min, reference_max AS reference_max, is_abnormal AS is_abnormal, make_timestamp(recorded_at) AS recorded_at
    FROM cur_labs_latest WHERE rn = 1 AND op <> 'd'
)
SELECT a.department, CAST(count(*) AS BIGINT) AS results, CAST(count(*) FILTER (WHERE l.is_abnormal) AS BIGINT) AS abnormal,
       CAST(count(DISTINCT l.patient_id) AS BIGINT) AS patients
FROM cur_labs l JOIN cur_appointments a ON a.appointment_id = l.appointment_id
GROUP BY a.department
