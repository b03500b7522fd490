WITH carried AS $carried_values
SELECT if(job = 'node_exporter', 'host_exporter_uptime', 'db_exporter_uptime') AS panel, job, instance, labels, t,
       (epoch(t) - value) / 60 AS value
FROM carried WHERE metric = 'process_start_time_seconds' AND job IN ('postgres_exporter', 'node_exporter')
UNION ALL
SELECT 'connections', job, instance, labels, t, value
FROM carried WHERE metric = 'pg_stat_activity_count' AND datname IS NOT NULL
UNION ALL
SELECT 'size_mb', job, instance, labels, t, value / 1048576
FROM carried WHERE metric = 'pg_database_size_bytes' AND datname IS NOT NULL
UNION ALL
SELECT 'rows_processed', job, instance, labels, t, a.value + b.value
FROM carried a JOIN carried b USING (job, instance, labels, datname, t)
WHERE a.metric = 'pg_stat_database_tup_returned' AND b.metric = 'pg_stat_database_tup_fetched'
