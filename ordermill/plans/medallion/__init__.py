"""End-to-end medallion pipeline from raw orders to the published star schema, run as a single job."""
