SELECT panel, job, instance, labels, t, value,
       len([1 FOR threshold IN CASE panel
           WHEN 'db_exporter_uptime' THEN [1] WHEN 'size_mb' THEN [2000] WHEN 'status' THEN [1]
           WHEN 'blks_hit' THEN [100, 1000, 1001] WHEN 'cache_hit_pct' THEN [80, 90, 100] ELSE []
       END IF threshold <= round(value, 6)])::INT AS band
FROM (
    SELECT * FROM $db_gauges
    UNION ALL SELECT * FROM $db_activity_rates
    UNION ALL SELECT 'cache_hit_pct', * FROM $db_cache_hit_pct
    UNION ALL SELECT 'status', '', '', '', t, value FROM $db_status
)
WHERE t IN $dashboard_steps AND NOT isnan(value)
QUALIFY t = max(t) OVER (PARTITION BY panel, job, instance, labels)
