-- Bronze lab results after a retried micro-batch: equal to one run.
WITH bronze_lab_results_text AS (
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
)
SELECT * FROM bronze_lab_results
