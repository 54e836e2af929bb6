"""Bronze layer: ingest raw orders into one flat table and generate test data from them."""
