WITH steps AS (
    SELECT *, epoch(window_start) - epoch(lag(window_start) OVER in_order) AS step
    FROM window_moments WINDOW in_order AS (PARTITION BY sensor_id ORDER BY window_start)
)
SELECT sensor_id, window_start, count(*) OVER so_far AS point_number,
    1 + count(*) FILTER (step > 30) OVER so_far AS segment_number, mean_temp
FROM steps WINDOW so_far AS (PARTITION BY sensor_id ORDER BY window_start)
