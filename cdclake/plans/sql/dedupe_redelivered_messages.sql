-- Every event once at its first copy's position, with its copy count.
WITH live AS (
    SELECT topic, arg_min("partition", ("partition", "offset")) AS "partition",
           arg_min("offset", ("partition", "offset")) AS "offset", CAST(count(*) AS BIGINT) AS copies
    FROM change_log WHERE value IS NOT NULL
    GROUP BY topic, key, value
),
tombstones AS (
    SELECT topic, "partition", "offset", CAST(count(*) AS BIGINT) AS copies
    FROM change_log WHERE value IS NULL
    GROUP BY topic, "partition", "offset"
)
SELECT * FROM live UNION ALL SELECT * FROM tombstones
