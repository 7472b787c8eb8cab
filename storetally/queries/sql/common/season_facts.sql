-- The report rows that a backfill of the default period loads as facts.
SELECT * FROM sound_rows
WHERE landing_page_path <> '' AND brand IN (SELECT brand FROM configured) AND date IN (SELECT date FROM season_days)
