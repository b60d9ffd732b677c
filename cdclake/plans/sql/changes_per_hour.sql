-- Distinct change events per table, op and commit hour.
WITH events AS (
    SELECT DISTINCT topic, key, value FROM change_log WHERE topic IN ('clinic.public.patients', 'clinic.public.appointments', 'clinic.public.lab_results') AND value IS NOT NULL
),
parsed AS (
    SELECT topic, CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value))) THEN try(decode(value)) END AS v
    FROM events
),
typed AS (
    SELECT regexp_extract(topic, '[^.]*$') AS table_name,
           CASE WHEN json_type(v, '$.op') = 'VARCHAR' THEN json_extract_string(v, '$.op') END AS op,
           CASE WHEN json_type(v, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.source.ts_ms') AS BIGINT) END AS ts
    FROM parsed WHERE json_type(v) = 'OBJECT'
)
SELECT table_name, op, date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, CAST(count(*) AS BIGINT) AS events
FROM typed WHERE op IN ('r', 'c', 'u', 'd') AND ts IS NOT NULL
GROUP BY 1, 2, 3
