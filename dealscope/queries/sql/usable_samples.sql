SELECT metric, job, instance,
       coalesce(array_to_string(
           [entry.key || '=' || entry.value FOR entry IN list_sort(map_entries(sample.labels)) IF entry.value <> ''],
           ','
       ), '') AS labels,
       nullif(sample.labels['datname'], '') AS datname, nullif(sample.labels['mode'], '') AS mode,
       epoch_us(ts) AS micros, value
FROM metric_samples sample
WHERE isfinite(value)
