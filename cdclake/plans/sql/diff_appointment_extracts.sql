-- One create, update or delete per appointment that differs between the
-- 2026-04-30 and 2026-05-31 extracts; other columns from the new row.
WITH o AS (SELECT * FROM appointment_extracts WHERE extract_date = DATE '2026-04-30'),
     n AS (SELECT * FROM appointment_extracts WHERE extract_date = DATE '2026-05-31')
SELECT coalesce(n.appointment_id, o.appointment_id) AS appointment_id,
       CASE WHEN o.appointment_id IS NULL THEN 'c' WHEN n.appointment_id IS NULL THEN 'd' ELSE 'u' END AS op,
       n.patient_id, n.doctor_name, n.department, n.scheduled_at, n.status, n.notes
FROM o FULL OUTER JOIN n ON o.appointment_id = n.appointment_id
WHERE o.appointment_id IS NULL OR n.appointment_id IS NULL
   OR o.patient_id IS DISTINCT FROM n.patient_id OR o.doctor_name IS DISTINCT FROM n.doctor_name
   OR o.department IS DISTINCT FROM n.department OR o.scheduled_at IS DISTINCT FROM n.scheduled_at
   OR o.status IS DISTINCT FROM n.status OR o.notes IS DISTINCT FROM n.notes
