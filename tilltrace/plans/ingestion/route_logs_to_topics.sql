SELECT * FROM routed_rows
