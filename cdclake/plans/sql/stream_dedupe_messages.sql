-- Each change event once, at its first copy's position.
SELECT topic, min("partition") AS "partition", arg_min("offset", ("partition", "offset")) AS "offset"
FROM change_log WHERE value IS NOT NULL GROUP BY topic, key, value
UNION ALL
SELECT DISTINCT topic, "partition", "offset" FROM change_log WHERE value IS NULL
