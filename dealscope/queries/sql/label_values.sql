SELECT metric, label, label_value,
       make_timestamp(min(epoch_us(ts))) AS first_seen, make_timestamp(max(epoch_us(ts))) AS last_seen
FROM (
    SELECT metric, ts, unnest(map_keys(labels) || ['job', 'instance']) AS label,
           unnest(map_values(labels) || [job, instance]) AS label_value
    FROM metric_samples
)
WHERE label_value <> ''
GROUP BY ALL
