-- Clinical messages with no usable row and the first reason.
WITH msgs AS (
    SELECT topic, "partition", "offset", "timestamp", key, value,
           CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value))) THEN try(decode(value)) END AS v
    FROM change_log WHERE topic IN ('clinic.public.patients', 'clinic.public.appointments', 'clinic.public.lab_results')
)
SELECT topic, "partition", "offset", reason FROM (
    SELECT topic, "partition", "offset",
           CASE WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 'invalid_json'
                WHEN coalesce(json_type(v, '$.op') = 'VARCHAR' AND json_extract_string(v, '$.op') = 'd', false) THEN NULL
                WHEN coalesce(json_type(v, '$.after') <> 'OBJECT', true) THEN 'no_after'
                WHEN NOT coalesce(json_type(v, '$.op') = 'VARCHAR' AND json_extract_string(v, '$.op') IN ('r', 'c', 'u', 'd'), false) THEN 'bad_op'
                WHEN (CASE regexp_extract(topic, '[^.]*$')
                        WHEN 'patients' THEN json_type(v, '$.after.patient_id')
                        WHEN 'appointments' THEN json_type(v, '$.after.appointment_id')
                        ELSE json_type(v, '$.after.result_id') END) NOT IN ('BIGINT', 'UBIGINT')
                  OR (CASE regexp_extract(topic, '[^.]*$')
                        WHEN 'patients' THEN json_type(v, '$.after.patient_id')
                        WHEN 'appointments' THEN json_type(v, '$.after.appointment_id')
                        ELSE json_type(v, '$.after.result_id') END) IS NULL
                  OR TRY_CAST(CASE regexp_extract(topic, '[^.]*$')
                        WHEN 'patients' THEN json_extract_string(v, '$.after.patient_id')
                        WHEN 'appointments' THEN json_extract_string(v, '$.after.appointment_id')
                        ELSE json_extract_string(v, '$.after.result_id') END AS BIGINT) IS NULL THEN 'null_key'
           END AS reason
    FROM msgs WHERE value IS NOT NULL
) WHERE reason IS NOT NULL
