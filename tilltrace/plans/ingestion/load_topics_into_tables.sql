SELECT * FROM stored_rows
