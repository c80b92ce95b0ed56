-- The raw trip table as stored.
SELECT * FROM trip_records
