SELECT make_timestamp((newest // 15000000 - unnest(range(1440))) * 15000000) AS t
FROM (SELECT max(epoch_us(ts)) AS newest FROM metric_samples)
WHERE newest IS NOT NULL
