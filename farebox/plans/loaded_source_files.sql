-- Distinct non-NULL file names in the raw trip table.
SELECT DISTINCT source_file FROM trip_records WHERE source_file IS NOT NULL
