SELECT replace(metric, 'pg_stat_database_', '') AS panel, job, instance, labels, t, value
FROM $window_rates
WHERE seconds = 60 AND datname IS NOT NULL
  AND regexp_full_match(metric,
                        'pg_stat_database_(blks_read|blks_hit|tup_fetched|tup_returned|xact_commit|xact_rollback)')
