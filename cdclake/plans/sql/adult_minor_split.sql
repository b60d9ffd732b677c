-- Total, adult and minor counts of current patients on 2026-06-01.
WITH cur_patients_msgs AS (
    SELECT key, value, "partition", "offset" FROM change_log
    WHERE topic = 'clinic.public.patients' AND value IS NOT NULL
),
cur_patients_folded AS (
    SELECT key, value, min("partition") AS "partition", arg_min("offset", ("partition", "offset")) AS "offset"
    FROM cur_patients_msgs GROUP BY key, value
),
cur_patients_text AS (
    SELECT "partition", "offset", try(decode(key)) AS k, try(decode(value)) AS v FROM cur_patients_folded
),
cur_patients_objects AS (
    SELECT "partition", "offset",
           CASE WHEN k IS NOT NULL AND json_valid(k) THEN k END AS k,
           CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS v
    FROM cur_patients_text
),
cur_patients_env AS (
    SELECT "partition", "offset",
           CASE WHEN k IS NOT NULL AND json_type(k) = 'OBJECT' THEN CASE WHEN json_type(k, '$.patient_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(k, '$.patient_id') AS BIGINT) END END AS key_id,
           CASE WHEN json_type(v, '$.op') = 'VARCHAR' THEN json_extract_string(v, '$.op') END AS op,
           CASE WHEN json_type(v, '$.after') = 'OBJECT' THEN json_extract(v, '$.after') END AS img,
           CASE WHEN json_type(v, '$.source') = 'OBJECT' THEN CASE WHEN json_type(v, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.source.ts_ms') AS BIGINT) END END AS source_ts_ms
    FROM cur_patients_objects WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
),
cur_patients_events AS (
    SELECT key_id, "partition", "offset", op, source_ts_ms,
           CASE WHEN json_type(img, '$.patient_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.patient_id') AS BIGINT) END AS patient_id,
           CASE WHEN json_type(img, '$.first_name') = 'VARCHAR' THEN json_extract_string(img, '$.first_name') WHEN json_type(img, '$.first_name') NOT IN ('NULL') THEN CAST(json_extract(img, '$.first_name') AS VARCHAR) END AS first_name,
           CASE WHEN json_type(img, '$.last_name') = 'VARCHAR' THEN json_extract_string(img, '$.last_name') WHEN json_type(img, '$.last_name') NOT IN ('NULL') THEN CAST(json_extract(img, '$.last_name') AS VARCHAR) END AS last_name,
           CASE WHEN json_type(img, '$.date_of_birth') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.date_of_birth') AS INTEGER) END AS date_of_birth,
           CASE WHEN json_type(img, '$.gender') = 'VARCHAR' THEN json_extract_string(img, '$.gender') WHEN json_type(img, '$.gender') NOT IN ('NULL') THEN CAST(json_extract(img, '$.gender') AS VARCHAR) END AS gender,
           CASE WHEN json_type(img, '$.email') = 'VARCHAR' THEN json_extract_string(img, '$.email') WHEN json_type(img, '$.email') NOT IN ('NULL') THEN CAST(json_extract(img, '$.email') AS VARCHAR) END AS email,
           CASE WHEN json_type(img, '$.phone') = 'VARCHAR' THEN json_extract_string(img, '$.phone') WHEN json_type(img, '$.phone') NOT IN ('NULL') THEN CAST(json_extract(img, '$.phone') AS VARCHAR) END AS phone,
           CASE WHEN json_type(img, '$.registered_at') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.registered_at') AS BIGINT) END AS registered_at,
           CASE WHEN json_type(img, '$.is_active') = 'BOOLEAN' THEN json_extract_string(img, '$.is_active') = 'true' END AS is_active
    FROM cur_patients_env
    WHERE key_id IS NOT NULL AND op IN ('r', 'c', 'u', 'd') AND (op = 'd' OR img IS NOT NULL)
),
cur_patients_latest AS (
    SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY "offset" DESC, "partition" DESC) AS rn FROM cur_patients_events
),
cur_patients AS (
    SELECT key_id AS patient_id, first_name AS first_name, last_name AS last_name, CAST(DATE '1970-01-01' + date_of_birth AS DATE) AS date_of_birth, gender AS gender, email AS email, phone AS phone, make_timestamp(registered_at) AS registered_at, is_active AS is_active
    FROM cur_patients_latest WHERE rn = 1 AND op <> 'd'
)
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE date_of_birth <= DATE '2026-06-01' - 6570) AS BIGINT) AS adults,
       CAST(count(*) FILTER (WHERE date_of_birth > DATE '2026-06-01' - 6570) AS BIGINT) AS minors
FROM cur_patients
