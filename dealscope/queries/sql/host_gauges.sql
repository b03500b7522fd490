WITH carried AS $carried_values,
pairs (panel, first_metric, second_metric) AS (
    VALUES ('uptime_hours', 'node_time_seconds', 'node_boot_time_seconds'),
           ('memory_pct', 'node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes'),
           ('swap_pct', 'node_memory_SwapFree_bytes', 'node_memory_SwapTotal_bytes')
)
SELECT replace(metric, 'node_', '') AS panel, job, instance, labels, t, value
FROM carried WHERE metric IN ('node_procs_running', 'node_load1')
UNION ALL
SELECT panel, job, instance, labels, t,
       if(panel = 'uptime_hours', (a.value - b.value) / 3600, 100 * (1 - a.value / b.value))
FROM (SELECT * FROM carried JOIN pairs ON metric = first_metric) a
JOIN (SELECT * FROM carried JOIN pairs ON metric = second_metric) b USING (panel, job, instance, labels, t)
