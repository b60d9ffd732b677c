-- Messages of the subscribed clinical topics, named by table.
SELECT regexp_extract(topic, '[^.]*$') AS table_name, topic, "partition", "offset"
FROM change_log
WHERE topic IN ('clinic.public.patients', 'clinic.public.appointments', 'clinic.public.lab_results')
