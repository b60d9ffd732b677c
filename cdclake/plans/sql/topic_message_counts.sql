-- Messages per subscribed topic, zero for a silent one.
WITH expected(topic) AS (
    VALUES ('clinic.public.patients'), ('clinic.public.appointments'), ('clinic.public.lab_results')
)
SELECT e.topic, CAST(count(c.topic) AS BIGINT) AS messages
FROM expected e LEFT JOIN change_log c ON c.topic = e.topic
GROUP BY e.topic
