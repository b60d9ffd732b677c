-- Each topic's earliest message and whether it is JSON with an op field.
WITH firsts AS (
    SELECT topic, min("partition") AS p FROM change_log GROUP BY topic
),
first_rows AS (
    SELECT c.topic, c."partition", min(c."offset") AS o FROM change_log c JOIN firsts f ON f.topic = c.topic AND f.p = c."partition"
    GROUP BY c.topic, c."partition"
),
chosen AS (
    SELECT r.topic, r."partition", r.o AS "offset", any_value(
        CASE WHEN try(decode(c.value)) IS NOT NULL AND json_valid(try(decode(c.value))) THEN try(decode(c.value)) END) AS v
    FROM first_rows r JOIN change_log c ON c.topic = r.topic AND c."partition" = r."partition" AND c."offset" = r.o
    GROUP BY r.topic, r."partition", r.o
)
SELECT topic, "partition", "offset", coalesce(json_type(v) = 'OBJECT' AND list_contains(json_keys(v), 'op'), false) AS has_op
FROM chosen
