"""Silver layer: one cleaned row per order, built from the raw export or the change feed."""
