SELECT *,
       len([1 FOR threshold IN CASE
           WHEN panel = 'procs_running' THEN [1] WHEN panel = 'swap_pct' THEN [10, 50]
           WHEN panel = 'disk_pct' THEN [50, 85]
           WHEN panel IN ('load1', 'uptime_hours', 'memory_pct', 'cpu_pct') THEN [80] ELSE []
       END IF threshold <= round(value, 6)])::INT AS band
FROM (
    SELECT panel, job, instance, labels, t, if(isnan(shown.value), 0, shown.value) AS value
    FROM (
        SELECT * FROM $host_gauges
        UNION ALL SELECT * FROM $host_io_rates
        UNION ALL SELECT 'cpu_pct', '', instance, '', t, value FROM $host_cpu_pct
        UNION ALL SELECT 'disk_pct', '', instance, '', t, value FROM $host_disk_pct
    ) shown
    WHERE t IN $dashboard_steps AND (panel = 'swap_pct' OR NOT isnan(shown.value))
    QUALIFY row_number() OVER (PARTITION BY panel, job, instance, labels ORDER BY isnan(shown.value), t DESC) = 1
)
