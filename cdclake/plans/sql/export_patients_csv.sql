-- Loaded patients, as read back from the exported CSV.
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
)
SELECT * FROM patients_accepted
