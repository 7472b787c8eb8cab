-- Every hour of the default period.
SELECT date, CAST(unnest(range(24)) AS INT) AS hour FROM season_days
