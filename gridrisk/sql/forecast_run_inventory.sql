-- Per issue date and element: files found, missing leads and late files.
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
),
dates AS (SELECT DISTINCT issue_date FROM counted),
grid AS (
    SELECT d.issue_date, c.element, c.first_lead FROM dates d CROSS JOIN element_catalog c
)
SELECT g.issue_date, g.element, 10 AS expected,
    CAST(count(k.path) AS INT) AS found,
    list_sort(list_filter(
        list_transform(range(10), lambda x: CAST(g.first_lead + 24 * x AS INT)),
        lambda x: NOT list_contains(coalesce(list(k.lead_hours) FILTER (WHERE k.path IS NOT NULL), []), x)
    )) AS missing_leads,
    CAST(count(k.path) FILTER (
        WHERE k.modification_time > CAST(g.issue_date + to_days(1) AS TIMESTAMP) + INTERVAL '23:59:59'
    ) AS INT) AS late
FROM grid g LEFT JOIN counted k ON k.issue_date = g.issue_date AND k.element = g.element
GROUP BY g.issue_date, g.element, g.first_lead
