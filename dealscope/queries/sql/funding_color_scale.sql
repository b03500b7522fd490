SELECT company_id, column_name, value,
       CASE
           WHEN value = mid THEN 0.5
           WHEN value < mid THEN 0.5 * (value - lo) / (mid - lo)
           ELSE 0.5 + 0.5 * (value - mid) / (hi - mid)
       END AS scale_position,
       value = lo AS is_min, value = hi AS is_max
FROM (
    SELECT *, min(value) OVER cells AS lo, median(value) OVER cells AS mid, max(value) OVER cells AS hi
    FROM (
        SELECT company_id, unnest(['total_raised', 'acquisitions_as_target']) AS column_name,
               unnest([total_raised::DOUBLE, acquisitions_as_target]) AS value
        FROM $funding_vs_acquisitions
    )
    WINDOW cells AS (PARTITION BY column_name)
)
