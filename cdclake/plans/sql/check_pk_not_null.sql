-- Rows of each CSV table whose key is empty, absent or not integer text.
WITH keys AS (
    SELECT 'patients' AS subject, trim(patient_id, ' ') AS k FROM patient_csv
    UNION ALL SELECT 'appointments', trim(appointment_id, ' ') FROM appointment_csv
    UNION ALL SELECT 'lab_results', trim(result_id, ' ') FROM lab_csv
),
bad AS (
    SELECT subject, CAST(count(*) FILTER (
        WHERE k IS NULL OR NOT regexp_full_match(k, '-?[0-9]+') OR TRY_CAST(k AS BIGINT) IS NULL) AS BIGINT) AS n
    FROM keys GROUP BY subject
)
SELECT 'tables' AS "group", 'pk_not_null' AS "check", subject, n AS observed, CAST(0 AS BIGINT) AS expected,
       n = 0 AS passed
FROM bad
