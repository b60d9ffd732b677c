-- One readable line per clinical change message.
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
SELECT table_name, "partition", "offset", coalesce(CASE op WHEN 'r' THEN 'READ (snapshot)' WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' ELSE op END, '?') AS operation,
       CASE table_name WHEN 'patients' THEN CASE WHEN json_type(image, '$.patient_id') = 'VARCHAR' THEN json_extract_string(image, '$.patient_id') WHEN json_type(image, '$.patient_id') NOT IN ('NULL') THEN CAST(json_extract(image, '$.patient_id') AS VARCHAR) END WHEN 'appointments' THEN CASE WHEN json_type(image, '$.appointment_id') = 'VARCHAR' THEN json_extract_string(image, '$.appointment_id') WHEN json_type(image, '$.appointment_id') NOT IN ('NULL') THEN CAST(json_extract(image, '$.appointment_id') AS VARCHAR) END WHEN 'lab_results' THEN CASE WHEN json_type(image, '$.result_id') = 'VARCHAR' THEN json_extract_string(image, '$.result_id') WHEN json_type(image, '$.result_id') NOT IN ('NULL') THEN CAST(json_extract(image, '$.result_id') AS VARCHAR) END END AS field_1,
       CASE table_name WHEN 'patients' THEN CASE WHEN json_type(image, '$.first_name') = 'VARCHAR' THEN json_extract_string(image, '$.first_name') WHEN json_type(image, '$.first_name') NOT IN ('NULL') THEN CAST(json_extract(image, '$.first_name') AS VARCHAR) END WHEN 'appointments' THEN CASE WHEN json_type(image, '$.patient_id') = 'VARCHAR' THEN json_extract_string(image, '$.patient_id') WHEN json_type(image, '$.patient_id') NOT IN ('NULL') THEN CAST(json_extract(image, '$.patient_id') AS VARCHAR) END WHEN 'lab_results' THEN CASE WHEN json_type(image, '$.patient_id') = 'VARCHAR' THEN json_extract_string(image, '$.patient_id') WHEN json_type(image, '$.patient_id') NOT IN ('NULL') THEN CAST(json_extract(image, '$.patient_id') AS VARCHAR) END END AS field_2,
       CASE table_name WHEN 'patients' THEN CASE WHEN json_type(image, '$.last_name') = 'VARCHAR' THEN json_extract_string(image, '$.last_name') WHEN json_type(image, '$.last_name') NOT IN ('NULL') THEN CAST(json_extract(image, '$.last_name') AS VARCHAR) END WHEN 'appointments' THEN CASE WHEN json_type(image, '$.department') = 'VARCHAR' THEN json_extract_string(image, '$.department') WHEN json_type(image, '$.department') NOT IN ('NULL') THEN CAST(json_extract(image, '$.department') AS VARCHAR) END WHEN 'lab_results' THEN CASE WHEN json_type(image, '$.test_name') = 'VARCHAR' THEN json_extract_string(image, '$.test_name') WHEN json_type(image, '$.test_name') NOT IN ('NULL') THEN CAST(json_extract(image, '$.test_name') AS VARCHAR) END END AS field_3,
       CASE table_name WHEN 'patients' THEN CASE WHEN json_type(image, '$.is_active') = 'VARCHAR' THEN json_extract_string(image, '$.is_active') WHEN json_type(image, '$.is_active') NOT IN ('NULL') THEN CAST(json_extract(image, '$.is_active') AS VARCHAR) END WHEN 'appointments' THEN CASE WHEN json_type(image, '$.status') = 'VARCHAR' THEN json_extract_string(image, '$.status') WHEN json_type(image, '$.status') NOT IN ('NULL') THEN CAST(json_extract(image, '$.status') AS VARCHAR) END WHEN 'lab_results' THEN CASE WHEN json_type(image, '$.is_abnormal') = 'VARCHAR' THEN json_extract_string(image, '$.is_abnormal') WHEN json_type(image, '$.is_abnormal') NOT IN ('NULL') THEN CAST(json_extract(image, '$.is_abnormal') AS VARCHAR) END END AS field_4
FROM objects
