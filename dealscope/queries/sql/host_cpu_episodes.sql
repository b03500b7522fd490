SELECT instance, min(t) AS first_t, max(t) AS last_t, count(*) AS n_steps, max(value) AS peak
FROM (
    SELECT *, epoch(t) - 15 * row_number() OVER (PARTITION BY instance ORDER BY t) AS episode
    FROM $host_cpu_pct
    WHERE round(value, 6) >= 80
)
GROUP BY instance, episode
