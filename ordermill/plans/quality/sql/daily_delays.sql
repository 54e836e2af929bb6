-- Hours from change to arrival, per day of arrival. Each update counts once.
WITH delays AS (
    SELECT DISTINCT update_id, received_at::DATE AS received_day, epoch(received_at - changed_at) / 3600 AS hours
    FROM order_updates
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY received_day ORDER BY hours) AS place,
           count(*) OVER (PARTITION BY received_day) AS size
    FROM delays
)
SELECT received_day, count(*) AS updates,
       min(hours) FILTER (place * 100 >= size * 50) AS p50_hours,
       min(hours) FILTER (place * 100 >= size * 99) AS p99_hours,
       max(hours) AS max_hours,
       count(*) FILTER (hours > 24) AS late_updates
FROM ranked
GROUP BY received_day
