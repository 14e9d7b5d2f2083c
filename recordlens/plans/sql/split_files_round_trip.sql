-- What comes back from the split files: every distinct row, unchanged.
SELECT DISTINCT * FROM split_people
