SELECT instance, t, (size - free) / size * 100 AS value
FROM (
    SELECT instance, t, sum(value) FILTER (metric = 'node_filesystem_size_bytes') AS size,
           sum(value) FILTER (metric = 'node_filesystem_free_bytes') AS free
    FROM $carried_values
    GROUP BY ALL
)
WHERE size IS NOT NULL AND free IS NOT NULL
