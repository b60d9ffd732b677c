-- Each clinical message's visible row image (after, else before) and record id.
WITH msgs AS (
    SELECT topic, "partition", "offset",
           CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value))) THEN try(decode(value)) END AS v
    FROM change_log WHERE topic IN ('clinic.public.patients', 'clinic.public.appointments', 'clinic.public.lab_results')
),
objects AS (
    SELECT regexp_extract(topic, '[^.]*$') AS table_name, "partition", "offset",
           CASE WHEN json_type(v, '$.op') = 'VARCHAR' THEN json_extract_string(v, '$.op')
                WHEN json_type(v, '$.op') NOT IN ('NULL') THEN CAST(json_extract(v, '$.op') AS VARCHAR) END AS op,
           CASE WHEN json_type(v, '$.after') = 'OBJECT' AND json_extract(v, '$.after') <> '{}' THEN json_extract(v, '$.after')
                WHEN json_type(v, '$.before') = 'OBJECT' AND json_extract(v, '$.before') <> '{}' THEN json_extract(v, '$.before') END AS image
    FROM msgs WHERE json_type(v) = 'OBJECT'
)
SELECT table_name, "partition", "offset", op, CAST(image AS VARCHAR) AS image, CASE table_name WHEN 'patients' THEN CASE WHEN json_type(image, '$.patient_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(image, '$.patient_id') AS BIGINT) END WHEN 'appointments' THEN CASE WHEN json_type(image, '$.appointment_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(image, '$.appointment_id') AS BIGINT) END WHEN 'lab_results' THEN CASE WHEN json_type(image, '$.result_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(image, '$.result_id') AS BIGINT) END END AS record_id
FROM objects
