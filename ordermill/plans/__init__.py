"""The shop's data pipelines, with one package per layer.

Within each package, ``jobs`` reads from and writes to given locations, ``queries`` holds the entry
points that take ``(spark, data_dir)`` and return a DataFrame, and ``sql`` specifies their results.
All other modules contain DataFrame transformations.
"""
