-- The loaded lines of the order files.
SELECT * FROM extract_order
