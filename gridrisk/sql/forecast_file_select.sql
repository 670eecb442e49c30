-- Counted grid files with element, issue date, lead and valid day.
WITH cat AS (
    SELECT element, column_name, first_lead,
        '/archive/' || replace(split_part(path_template, '{yyyyMMdd}', 1), '{el}', element) AS prefix
    FROM element_catalog
),
parts AS (
    SELECT path, modification_time,
        regexp_extract(path, '^(.*)([0-9]{8})08[.]([0-9]{3})$', 1) AS prefix,
        regexp_extract(path, '^(.*)([0-9]{8})08[.]([0-9]{3})$', 2) AS stamp,
        regexp_extract(path, '^(.*)([0-9]{8})08[.]([0-9]{3})$', 3) AS lead
    FROM grid_files
),
counted AS (
    SELECT p.path, p.modification_time, c.element, c.first_lead,
        CAST(try_strptime(p.stamp, '%Y%m%d') AS DATE) AS issue_date,
        CAST(p.lead AS INT) AS lead_hours
    FROM parts p JOIN cat c ON p.prefix = c.prefix AND p.stamp <> ''
    WHERE try_strptime(p.stamp, '%Y%m%d') IS NOT NULL
      AND CAST(p.lead AS INT) - c.first_lead BETWEEN 0 AND 24 * 9
      AND (CAST(p.lead AS INT) - c.first_lead) % 24 = 0
)
SELECT path, element, issue_date, lead_hours,
    CAST(issue_date + to_days(CAST((lead_hours - first_lead) / 24 AS INT)) AS DATE) AS time
FROM counted
