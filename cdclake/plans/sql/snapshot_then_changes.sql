-- The 2026-04-30 extract as snapshot events, then the changes to 2026-05-31.
WITH o AS (SELECT * FROM appointment_extracts WHERE extract_date = DATE '2026-04-30'),
     n AS (SELECT * FROM appointment_extracts WHERE extract_date = DATE '2026-05-31'),
     changes AS (
        SELECT coalesce(n.appointment_id, o.appointment_id) AS appointment_id,
               CASE WHEN o.appointment_id IS NULL THEN 'c' WHEN n.appointment_id IS NULL THEN 'd' ELSE 'u' END AS op,
               n.status
        FROM o FULL OUTER JOIN n ON o.appointment_id = n.appointment_id
        WHERE o.appointment_id IS NULL OR n.appointment_id IS NULL
           OR o.patient_id IS DISTINCT FROM n.patient_id OR o.doctor_name IS DISTINCT FROM n.doctor_name
           OR o.department IS DISTINCT FROM n.department OR o.scheduled_at IS DISTINCT FROM n.scheduled_at
           OR o.status IS DISTINCT FROM n.status OR o.notes IS DISTINCT FROM n.notes
     ),
     log AS (
        SELECT 0 AS phase, 'r' AS op, appointment_id, status FROM o
        UNION ALL
        SELECT 1 AS phase, op, appointment_id, status FROM changes
     )
SELECT CAST(row_number() OVER (ORDER BY phase, appointment_id) AS BIGINT) AS seq, op, appointment_id, status
FROM log
