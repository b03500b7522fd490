WITH rates AS (SELECT * FROM $window_rates WHERE seconds = 300)
SELECT job, instance, labels, t, hit.value / (hit.value + miss.value) * 100 AS value
FROM rates hit JOIN rates miss USING (job, instance, labels, datname, t)
WHERE hit.metric = 'pg_stat_database_blks_hit' AND miss.metric = 'pg_stat_database_blks_read'
