-- 20 sampled scheduled appointments completed, the next 5 cancelled.
WITH cands AS (
    SELECT appointment_id,
           row_number() OVER (ORDER BY md5('42:' || CAST(appointment_id AS VARCHAR)), appointment_id) AS rk
    FROM appointment_extracts
    WHERE extract_date = DATE '2026-05-31' AND status = 'scheduled'
)
SELECT appointment_id, 'scheduled' AS old_status,
       CASE WHEN rk <= 20 THEN 'completed' ELSE 'cancelled' END AS new_status, CAST(rk AS INTEGER) AS rank
FROM cands WHERE rk <= 25
