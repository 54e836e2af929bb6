"""Gold layer: a star schema with one fact table and six dimensions."""
