-- The counts of a cleaning run.
SELECT (SELECT count(*) FROM raw_orders) AS rows_in,
       count(*) AS rows_dedup,
       count(*) FILTER (filled_price IS NULL) AS null_prices_left,
       count(*) FILTER (fault IS NULL) AS rows_out
FROM {{ kept_copies }}
