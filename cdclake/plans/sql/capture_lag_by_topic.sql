-- Commit-to-broker lag per clinical topic: nearest-rank median and p99, max, late count.
WITH msgs AS (
    SELECT topic, "partition", "offset", "timestamp", key, value,
           CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value))) THEN try(decode(value)) END AS v
    FROM change_log WHERE topic IN ('clinic.public.patients', 'clinic.public.appointments', 'clinic.public.lab_results')
),
once AS (
    SELECT topic, "partition", "offset", any_value("timestamp") AS ts, any_value(v) AS v
    FROM msgs GROUP BY topic, "partition", "offset"
),
lags AS (
    SELECT topic, "partition", "offset", ts, src,
           CAST(floor(epoch_us(ts) / 1000) AS BIGINT) - src AS lag_ms
    FROM (SELECT *, CASE WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
                         THEN TRY_CAST(json_extract_string(v, '$.source.ts_ms') AS BIGINT) END AS src FROM once)
    WHERE src IS NOT NULL
)
SELECT topic, CAST(n AS BIGINT) AS messages,
       min(lag_ms) FILTER (WHERE rk >= ceil(0.5 * n)) AS p50_ms,
       min(lag_ms) FILTER (WHERE rk >= ceil(0.99 * n)) AS p99_ms,
       max(lag_ms) AS max_ms, CAST(count(*) FILTER (WHERE lag_ms > 60000) AS BIGINT) AS late
FROM (SELECT topic, lag_ms, row_number() OVER (PARTITION BY topic ORDER BY lag_ms) AS rk, count(*) OVER (PARTITION BY topic) AS n FROM lags)
GROUP BY topic, n
