SELECT * EXCLUDE (status) FROM dump_messages
