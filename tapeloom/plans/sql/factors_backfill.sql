SELECT * FROM factors_ingest
