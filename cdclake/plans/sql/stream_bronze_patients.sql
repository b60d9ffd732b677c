-- Bronze patients: op and the typed after image of every message that has one.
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
)
SELECT * FROM bronze_patients
