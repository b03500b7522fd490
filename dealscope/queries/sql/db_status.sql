SELECT t, coalesce(max(value), 0) AS value, count(value) = 0 AS absent
FROM $dashboard_steps
LEFT JOIN (SELECT t, value FROM $carried_values WHERE metric = 'pg_up') USING (t)
GROUP BY t
