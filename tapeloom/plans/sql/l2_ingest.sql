SELECT * EXCLUDE (msg_no) FROM ingested_levels
