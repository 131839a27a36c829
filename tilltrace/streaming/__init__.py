"""Jobs that incrementally update tables and topics from a stream or successive batch loads."""
