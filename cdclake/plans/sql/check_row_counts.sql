-- Row count of each loaded table against an expected 0.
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
appointments_typed AS (
    SELECT appointment_id AS key_text,
           CASE WHEN regexp_full_match(NULLIF(trim(appointment_id, ' '), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(appointment_id, ' '), '') AS BIGINT) END AS appointment_id,
           CASE WHEN regexp_full_match(NULLIF(trim(patient_id, ' '), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(patient_id, ' '), '') AS BIGINT) END AS patient_id,
           NULLIF(trim(doctor_name, ' '), '') AS doctor_name,
           NULLIF(trim(department, ' '), '') AS department,
           CASE WHEN regexp_full_match(NULLIF(trim(scheduled_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(NULLIF(trim(scheduled_at, ' '), '') AS TIMESTAMP) END AS scheduled_at,
           NULLIF(trim(status, ' '), '') AS status,
           CASE WHEN NULLIF(trim(notes, ' '), '') = 'NaN' THEN NULL ELSE NULLIF(trim(notes, ' '), '') END AS notes,
           CASE WHEN regexp_full_match(NULLIF(trim(appointment_id, ' '), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(appointment_id, ' '), '') AS BIGINT) END IS NULL AS bad_key,
           (NULLIF(trim(patient_id, ' '), '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(trim(patient_id, ' '), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(patient_id, ' '), '') AS BIGINT) END IS NULL) OR (NULLIF(trim(scheduled_at, ' '), '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(trim(scheduled_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(NULLIF(trim(scheduled_at, ' '), '') AS TIMESTAMP) END IS NULL) AS bad_value
    FROM appointment_csv
),
appointments_conflicts AS (
    SELECT appointment_id FROM appointments_typed WHERE NOT bad_key AND NOT bad_value
    GROUP BY appointment_id HAVING count(DISTINCT (appointment_id, patient_id, doctor_name, department, scheduled_at, status, notes)) > 1
),
appointments_clean AS (
    SELECT DISTINCT appointment_id, patient_id, doctor_name, department, scheduled_at, status, notes FROM appointments_typed
    WHERE NOT bad_key AND NOT bad_value AND appointment_id NOT IN (SELECT appointment_id FROM appointments_conflicts)
),
appointments_judged AS (
    SELECT *, CASE WHEN bad_key THEN 'bad_key' WHEN bad_value THEN 'bad_value'
                   WHEN appointment_id IN (SELECT appointment_id FROM appointments_conflicts) THEN 'duplicate_key'
                   WHEN (patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients_accepted)) THEN 'orphan' END AS reason
    FROM appointments_typed
),
appointments_accepted AS (
    SELECT DISTINCT appointment_id, patient_id, doctor_name, department, scheduled_at, status, notes FROM appointments_judged WHERE reason IS NULL
),
lab_results_typed AS (
    SELECT result_id AS key_text,
           CASE WHEN regexp_full_match(NULLIF(trim(result_id, ' '), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(result_id, ' '), '') AS BIGINT) END AS result_id,
           CASE WHEN regexp_full_match(NULLIF(trim(patient_id, ' '), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(patient_id, ' '), '') AS BIGINT) END AS patient_id,
           CASE WHEN regexp_full_match(NULLIF(trim(appointment_id, ' '), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(appointment_id, ' '), '') AS BIGINT) END AS appointment_id,
           NULLIF(trim(test_name, ' '), '') AS test_name,
           CASE WHEN regexp_full_match(NULLIF(trim(result_value, ' '), ''), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(trim(result_value, ' '), '') AS DOUBLE) END AS result_value,
           NULLIF(trim(unit, ' '), '') AS unit,
           CASE WHEN regexp_full_match(NULLIF(trim(reference_min, ' '), ''), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(trim(reference_min, ' '), '') AS DOUBLE) END AS reference_min,
           CASE WHEN regexp_full_match(NULLIF(trim(reference_max, ' '), ''), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(trim(reference_max, ' '), '') AS DOUBLE) END AS reference_max,
           CASE NULLIF(trim(is_abnormal, ' '), '') WHEN 'True' THEN true WHEN 'False' THEN false END AS is_abnormal,
           CASE WHEN regexp_full_match(NULLIF(trim(recorded_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(NULLIF(trim(recorded_at, ' '), '') AS TIMESTAMP) END AS recorded_at,
           CASE WHEN regexp_full_match(NULLIF(trim(result_id, ' '), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(result_id, ' '), '') AS BIGINT) END IS NULL AS bad_key,
           (NULLIF(trim(patient_id, ' '), '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(trim(patient_id, ' '), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(patient_id, ' '), '') AS BIGINT) END IS NULL) OR (NULLIF(trim(appointment_id, ' '), '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(trim(appointment_id, ' '), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(appointment_id, ' '), '') AS BIGINT) END IS NULL) OR (NULLIF(trim(result_value, ' '), '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(trim(result_value, ' '), ''), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(trim(result_value, ' '), '') AS DOUBLE) END IS NULL) OR (NULLIF(trim(reference_min, ' '), '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(trim(reference_min, ' '), ''), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(trim(reference_min, ' '), '') AS DOUBLE) END IS NULL) OR (NULLIF(trim(reference_max, ' '), '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(trim(reference_max, ' '), ''), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(trim(reference_max, ' '), '') AS DOUBLE) END IS NULL) OR (NULLIF(trim(recorded_at, ' '), '') IS NOT NULL AND CASE WHEN regexp_full_match(NULLIF(trim(recorded_at, ' '), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(NULLIF(trim(recorded_at, ' '), '') AS TIMESTAMP) END IS NULL) AS bad_value
    FROM lab_csv
),
lab_results_conflicts AS (
    SELECT result_id FROM lab_results_typed WHERE NOT bad_key AND NOT bad_value
    GROUP BY result_id HAVING count(DISTINCT (result_id, patient_id, appointment_id, test_name, result_value, unit, reference_min, reference_max, is_abnormal, recorded_at)) > 1
),
lab_results_clean AS (
    SELECT DISTINCT result_id, patient_id, appointment_id, test_name, result_value, unit, reference_min, reference_max, is_abnormal, recorded_at FROM lab_results_typed
    WHERE NOT bad_key AND NOT bad_value AND result_id NOT IN (SELECT result_id FROM lab_results_conflicts)
),
lab_results_judged AS (
    SELECT *, CASE WHEN bad_key THEN 'bad_key' WHEN bad_value THEN 'bad_value'
                   WHEN result_id IN (SELECT result_id FROM lab_results_conflicts) THEN 'duplicate_key'
                   WHEN (patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients_accepted)) OR (appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointments_accepted)) THEN 'orphan' END AS reason
    FROM lab_results_typed
),
lab_results_accepted AS (
    SELECT DISTINCT result_id, patient_id, appointment_id, test_name, result_value, unit, reference_min, reference_max, is_abnormal, recorded_at FROM lab_results_judged WHERE reason IS NULL
)
SELECT 'tables' AS "group", 'row_count' AS "check", subject, n AS observed, CAST(0 AS BIGINT) AS expected, n = 0 AS passed FROM (
    SELECT 'patients' AS subject, CAST(count(*) AS BIGINT) AS n FROM patients_accepted
    UNION ALL SELECT 'appointments', CAST(count(*) AS BIGINT) FROM appointments_accepted
    UNION ALL SELECT 'lab_results', CAST(count(*) AS BIGINT) FROM lab_results_accepted
)
