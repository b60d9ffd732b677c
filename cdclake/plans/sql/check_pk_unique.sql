-- Keys of each CSV table held by two or more rows that differ as received.
SELECT 'tables' AS "group", 'pk_unique' AS "check", subject, n AS observed, CAST(0 AS BIGINT) AS expected, n = 0 AS passed FROM (
    SELECT 'patients' AS subject, CAST(count(*) AS BIGINT) AS n FROM (
        SELECT TRY_CAST(trim(r.patient_id, ' ') AS BIGINT) AS k FROM patient_csv r
        WHERE regexp_full_match(trim(r.patient_id, ' '), '-?[0-9]+') GROUP BY 1 HAVING k IS NOT NULL AND count(DISTINCT r) > 1
    )
    UNION ALL
    SELECT 'appointments' AS subject, CAST(count(*) AS BIGINT) AS n FROM (
        SELECT TRY_CAST(trim(r.appointment_id, ' ') AS BIGINT) AS k FROM appointment_csv r
        WHERE regexp_full_match(trim(r.appointment_id, ' '), '-?[0-9]+') GROUP BY 1 HAVING k IS NOT NULL AND count(DISTINCT r) > 1
    )
    UNION ALL
    SELECT 'lab_results' AS subject, CAST(count(*) AS BIGINT) AS n FROM (
        SELECT TRY_CAST(trim(r.result_id, ' ') AS BIGINT) AS k FROM lab_csv r
        WHERE regexp_full_match(trim(r.result_id, ' '), '-?[0-9]+') GROUP BY 1 HAVING k IS NOT NULL AND count(DISTINCT r) > 1
    )
)
