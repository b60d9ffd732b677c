-- Each intake row with unit and range from the standard catalogue.
WITH cat AS (
    SELECT lower(trim(test_name, ' ')) AS test_name, unit, reference_min, reference_max
    FROM lab_tests WHERE catalogue = 'standard'
)
SELECT i.intake_ref, lower(trim(i.test_name, ' ')) AS test_name, c.unit, c.reference_min, c.reference_max
FROM lab_intake i LEFT JOIN cat c ON c.test_name = lower(trim(i.test_name, ' '))
