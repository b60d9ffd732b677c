-- Non-null messages per topic that are not JSON objects with an op key.
WITH msgs AS (
    SELECT topic, "partition", "offset", "timestamp", key, value,
           CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value))) THEN try(decode(value)) END AS v
    FROM change_log WHERE topic IN ('clinic.public.patients', 'clinic.public.appointments', 'clinic.public.lab_results')
)
SELECT 'topics' AS "group", 'envelopes' AS "check", e.topic AS subject, CAST(coalesce(b.n, 0) AS BIGINT) AS observed,
       CAST(0 AS BIGINT) AS expected, coalesce(b.n, 0) = 0 AS passed
FROM (VALUES ('clinic.public.patients'), ('clinic.public.appointments'), ('clinic.public.lab_results')) e(topic)
LEFT JOIN (
    SELECT topic, count(*) FILTER (WHERE NOT coalesce(json_type(v) = 'OBJECT' AND list_contains(json_keys(v), 'op'), false)) AS n
    FROM msgs WHERE value IS NOT NULL GROUP BY topic
) b ON b.topic = e.topic
