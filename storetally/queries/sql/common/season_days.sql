-- Every date of the default period.
SELECT CAST(unnest(generate_series(DATE '2025-10-01', DATE '2025-11-11', INTERVAL 1 DAY)) AS DATE) AS date
