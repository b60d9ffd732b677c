-- Patients changed between the loaded CSV and current state.
WITH patients_typed AS (
    SELECT patient_id AS key_text,
           CASE WHEN regexp_full_match(NULLIF(trim(patient_id, ' '), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(patient_id, ' '), '') AS BIGINT) END AS patient_id,
           NULLIF(trim(first_name, ' '), '') AS first_name,
           NULLIF(trim(last_name, ' '), '') AS last_name,
           CASE WHEN regexp_full_match(NULLIF(trim(date_of_birth, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(trim(date_of_birth, ' '), '') AS DATE) END AS date_of_birth,
           NULLIF(trim(gender, ' '), '') AS gender,
           NULLIF(trim(email, ' '), '') AS email,
           NULLIF(trim(phone, ' '), '') AS phone,
           CASE WHEN regexp_full_match(NULLIF(trim(registered_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(NULLIF(trim(registered_at, ' '), '') AS TIMESTAMP) END AS registered_at,
           CASE NULLIF(trim(is_active, ' '), '') WHEN 'True' THEN true WHEN 'False' THEN false END AS is_active,
           CASE WHEN regexp_full_match(NULLIF(trim(patient_id, ' '), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(patient_id, ' '), '') AS BIGINT) END IS NULL AS bad_key,
           (NULLIF(trim(date_of_birth, ' '), '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(trim(date_of_birth, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(NULLIF(trim(date_of_birth, ' '), '') AS DATE) END IS NULL) OR (NULLIF(trim(registered_at, ' '), '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(trim(registered_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(NULLIF(trim(registered_at, ' '), '') AS TIMESTAMP) END IS NULL) AS bad_value
    FROM patient_csv
),
patients_conflicts AS (
    SELECT patient_id FROM patients_typed WHERE NOT bad_key AND NOT bad_value
    GROUP BY patient_id HAVING count(DISTINCT (patient_id, first_name, last_name, date_of_birth, gender, email, phone, registered_at, is_active)) > 1
),
patients_clean AS (
    SELECT DISTINCT patient_id, first_name, last_name, date_of_birth, gender, email, phone, registered_at, is_active FROM patients_typed
    WHERE NOT bad_key AND NOT bad_value AND patient_id NOT IN (SELECT patient_id FROM patients_conflicts)
),
patients_judged AS (
    SELECT *, CASE WHEN bad_key THEN 'bad_key' WHEN bad_value THEN 'bad_value'
                   WHEN patient_id IN (SELECT patient_id FROM patients_conflicts) THEN 'duplicate_key'
                   WHEN false THEN 'orphan' END AS reason
    FROM patients_typed
),
patients_accepted AS (
    SELECT DISTINCT patient_id, first_name, last_name, date_of_birth, gender, email, phone, registered_at, is_active FROM patients_judged WHERE reason IS NULL
),
cur_patients_msgs AS (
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
SELECT coalesce(n.patient_id, o.patient_id) AS patient_id,
       CASE WHEN o.patient_id IS NULL THEN 'c' WHEN n.patient_id IS NULL THEN 'd' ELSE 'u' END AS op,
       CASE WHEN o.patient_id IS NOT NULL AND n.patient_id IS NOT NULL THEN concat_ws(',', CASE WHEN o.first_name IS DISTINCT FROM n.first_name THEN 'first_name' END, CASE WHEN o.last_name IS DISTINCT FROM n.last_name THEN 'last_name' END, CASE WHEN o.date_of_birth IS DISTINCT FROM n.date_of_birth THEN 'date_of_birth' END, CASE WHEN o.gender IS DISTINCT FROM n.gender THEN 'gender' END, CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END, CASE WHEN o.phone IS DISTINCT FROM n.phone THEN 'phone' END, CASE WHEN o.registered_at IS DISTINCT FROM n.registered_at THEN 'registered_at' END, CASE WHEN o.is_active IS DISTINCT FROM n.is_active THEN 'is_active' END) END AS changed_columns
FROM patients_accepted o FULL OUTER JOIN cur_patients n ON n.patient_id = o.patient_id
WHERE o.patient_id IS NULL OR n.patient_id IS NULL OR o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name OR o.date_of_birth IS DISTINCT FROM n.date_of_birth OR o.gender IS DISTINCT FROM n.gender OR o.email IS DISTINCT FROM n.email OR o.phone IS DISTINCT FROM n.phone OR o.registered_at IS DISTINCT FROM n.registered_at OR o.is_active IS DISTINCT FROM n.is_active
