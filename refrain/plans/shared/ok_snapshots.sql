-- The snapshots whose counters can be used.
SELECT * EXCLUDE (ok) FROM checked_overviews WHERE ok
