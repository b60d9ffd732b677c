-- Expected change topics with no messages.
WITH expected(topic) AS (
    VALUES ('clinic.public.patients'), ('clinic.public.appointments'), ('clinic.public.lab_results'),
           ('clinic.public.prescriptions')
)
SELECT e.topic FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM change_log c WHERE c.topic = e.topic)
