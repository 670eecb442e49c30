-- Distinct kriging targets of the samples with their own attributes.
SELECT DISTINCT date, lon, lat, year, month, day, area FROM samples
