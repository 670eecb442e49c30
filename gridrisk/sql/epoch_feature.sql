-- Seconds from 1970-01-01 to each training row's date at midnight, no zone shift.
SELECT region, row_index, date,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(epoch(try_strptime(date, '%Y-%m-%d')) AS DOUBLE) END AS epoch
FROM samples
