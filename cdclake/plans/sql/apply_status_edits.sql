-- Status edits applied to the 2026-05-31 extract, latest accepted edit winning.
WITH base AS (SELECT appointment_id, status FROM appointment_extracts WHERE extract_date = DATE '2026-05-31'),
     edits AS (SELECT DISTINCT * FROM status_edits),
     accepted AS (
        SELECT appointment_id, lower(trim(status, ' ')) AS s, edited_at, edit_id FROM edits
        WHERE lower(trim(status, ' ')) IN ('scheduled', 'completed', 'cancelled', 'no_show')
     ),
     ranked AS (
        SELECT appointment_id, s,
               row_number() OVER (PARTITION BY appointment_id ORDER BY edited_at DESC, edit_id DESC) AS rn
        FROM accepted
     )
SELECT b.appointment_id, coalesce(r.s, b.status) AS status, r.s IS NOT NULL AS edited
FROM base b LEFT JOIN ranked r ON r.appointment_id = b.appointment_id AND r.rn = 1
