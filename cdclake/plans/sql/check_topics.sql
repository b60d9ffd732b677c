-- Each expected topic exists and carries messages.
WITH expected(topic) AS (
    VALUES ('clinic.public.patients'), ('clinic.public.appointments'), ('clinic.public.lab_results')
),
counts AS (
    SELECT e.topic, CAST(count(c.topic) AS BIGINT) AS n
    FROM expected e LEFT JOIN change_log c ON c.topic = e.topic
    GROUP BY e.topic
)
SELECT 'topics' AS "group", 'has_messages' AS "check", topic AS subject, n AS observed,
       CAST(1 AS BIGINT) AS expected, n >= 1 AS passed
FROM counts
