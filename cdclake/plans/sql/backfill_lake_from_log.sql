-- Rows of each bronze and silver table rebuilt from the whole log.
WITH bronze_patients_text AS (
    SELECT CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value))) THEN try(decode(value)) END AS v
    FROM change_log WHERE topic = 'clinic.public.patients' AND value IS NOT NULL
),
bronze_patients_env AS (
    SELECT CASE WHEN json_type(v, '$.op') = 'VARCHAR' THEN json_extract_string(v, '$.op')
                WHEN json_type(v, '$.op') NOT IN ('NULL') THEN CAST(json_extract(v, '$.op') AS VARCHAR) END AS op,
           json_extract(v, '$.after') AS img
    FROM bronze_patients_text WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.after') = 'OBJECT'
),
bronze_patients AS (
    SELECT op,
           CASE WHEN json_type(img, '$.patient_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.patient_id') AS BIGINT) END AS patient_id,
           CASE WHEN json_type(img, '$.first_name') = 'VARCHAR' THEN json_extract_string(img, '$.first_name') WHEN json_type(img, '$.first_name') NOT IN ('NULL') THEN CAST(json_extract(img, '$.first_name') AS VARCHAR) END AS first_name,
           CASE WHEN json_type(img, '$.last_name') = 'VARCHAR' THEN json_extract_string(img, '$.last_name') WHEN json_type(img, '$.last_name') NOT IN ('NULL') THEN CAST(json_extract(img, '$.last_name') AS VARCHAR) END AS last_name,
           CASE WHEN json_type(img, '$.date_of_birth') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.date_of_birth') AS INTEGER) END AS date_of_birth,
           CASE WHEN json_type(img, '$.gender') = 'VARCHAR' THEN json_extract_string(img, '$.gender') WHEN json_type(img, '$.gender') NOT IN ('NULL') THEN CAST(json_extract(img, '$.gender') AS VARCHAR) END AS gender,
           CASE WHEN json_type(img, '$.email') = 'VARCHAR' THEN json_extract_string(img, '$.email') WHEN json_type(img, '$.email') NOT IN ('NULL') THEN CAST(json_extract(img, '$.email') AS VARCHAR) END AS email,
           CASE WHEN json_type(img, '$.phone') = 'VARCHAR' THEN json_extract_string(img, '$.phone') WHEN json_type(img, '$.phone') NOT IN ('NULL') THEN CAST(json_extract(img, '$.phone') AS VARCHAR) END AS phone,
           CASE WHEN json_type(img, '$.registered_at') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.registered_at') AS BIGINT) END AS registered_at,
           CASE WHEN json_type(img, '$.is_active') = 'BOOLEAN' THEN json_extract_string(img, '$.is_active') = 'true' END AS is_active
    FROM bronze_patients_env
),
bronze_appointments_text AS (
    SELECT CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value))) THEN try(decode(value)) END AS v
    FROM change_log WHERE topic = 'clinic.public.appointments' AND value IS NOT NULL
),
bronze_appointments_env AS (
    SELECT CASE WHEN json_type(v, '$.op') = 'VARCHAR' THEN json_extract_string(v, '$.op')
                WHEN json_type(v, '$.op') NOT IN ('NULL') THEN CAST(json_extract(v, '$.op') AS VARCHAR) END AS op,
           json_extract(v, '$.after') AS img
    FROM bronze_appointments_text WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.after') = 'OBJECT'
),
bronze_appointments AS (
    SELECT op,
           CASE WHEN json_type(img, '$.appointment_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.appointment_id') AS BIGINT) END AS appointment_id,
           CASE WHEN json_type(img, '$.patient_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.patient_id') AS BIGINT) END AS patient_id,
           CASE WHEN json_type(img, '$.doctor_name') = 'VARCHAR' THEN json_extract_string(img, '$.doctor_name') WHEN json_type(img, '$.doctor_name') NOT IN ('NULL') THEN CAST(json_extract(img, '$.doctor_name') AS VARCHAR) END AS doctor_name,
           CASE WHEN json_type(img, '$.department') = 'VARCHAR' THEN json_extract_string(img, '$.department') WHEN json_type(img, '$.department') NOT IN ('NULL') THEN CAST(json_extract(img, '$.department') AS VARCHAR) END AS department,
           CASE WHEN json_type(img, '$.scheduled_at') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(img, '$.scheduled_at') AS BIGINT) END AS scheduled_at,
           CASE WHEN json_type(img, '$.status') = 'VARCHAR' THEN json_extract_string(img, '$.status') WHEN json_type(img, '$.status') NOT IN ('NULL') THEN CAST(json_extract(img, '$.status') AS VARCHAR) END AS status,
           CASE WHEN json_type(img, '$.notes') = 'VARCHAR' THEN json_extract_string(img, '$.notes') WHEN json_type(img, '$.notes') NOT IN ('NULL') THEN CAST(json_extract(img, '$.notes') AS VARCHAR) END AS notes
    FROM bronze_appointments_env
),
bronze_lab_results_text AS (
    SELECT CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value))) THEN try(decode(value)) END AS v
    FROM change_log WHERE topic = 'clinic.public.lab_results' AND value IS NOT NULL
),
bronze_lab_results_env AS (
    SELECT CASE WHEN json_type(v, '$.op') = 'VARCHAR' THEN json_extract_string(v, '$.op')
                WHEN json_type(v, '$.op') NOT IN ('NULL') THEN CAST(json_extract(v, '$.op') AS VARCHAR) END AS op,
           json_extract(v, '$.after') AS img
    FROM bronze_lab_results_text WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.after') = 'OBJECT'
),
bronze_lab_results AS (
    SELECT op,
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
    FROM bronze_lab_results_env
),
silver_patients AS (
    SELECT patient_id, first_name, last_name,
           CAST(floor((20605 - date_of_birth) / 365) AS BIGINT) AS age, gender, is_active
    FROM bronze_patients WHERE date_of_birth IS NOT NULL AND floor((20605 - date_of_birth) / 365) >= 18
),
silver_appointments AS (
    SELECT appointment_id, patient_id, department, doctor_name, status
    FROM bronze_appointments WHERE status = 'completed'
),
silver_lab_results AS (
    SELECT result_id, patient_id, test_name, result_value, unit, reference_min, reference_max
    FROM bronze_lab_results WHERE is_abnormal
)
SELECT 'bronze' AS layer, 'patients' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bronze_patients
UNION ALL SELECT 'bronze', 'appointments', CAST(count(*) AS BIGINT) FROM bronze_appointments
UNION ALL SELECT 'bronze', 'lab_results', CAST(count(*) AS BIGINT) FROM bronze_lab_results
UNION ALL SELECT 'silver', 'patients', CAST(count(*) AS BIGINT) FROM silver_patients
UNION ALL SELECT 'silver', 'appointments', CAST(count(*) AS BIGINT) FROM silver_appointments
UNION ALL SELECT 'silver', 'lab_results', CAST(count(*) AS BIGINT) FROM silver_lab_results
