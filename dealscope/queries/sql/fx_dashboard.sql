SELECT *,
       len([1 FOR threshold IN CASE
           WHEN panel = 'api_ok' THEN [1] WHEN panel = 'cross_rate' THEN [50, 80, 100]
           WHEN panel IN ('scrape_age', 'average_rate', 'rate') THEN [80] ELSE []
       END IF threshold <= round(value, 6)])::INT AS band
FROM (
    SELECT panel, '' AS currency, job, instance, labels, t, value FROM $fx_feed_health
    UNION ALL SELECT 'rate_change', * FROM $fx_rate_change
    UNION ALL SELECT 'average_rate', '', '', '', '', t, value FROM $fx_average_rate
    UNION ALL
    SELECT unnest(['rate', 'cross_rate']), currency, job, instance, labels, t, unnest([usd_rate, cross_rate])
    FROM $fx_cross_rate
)
WHERE t IN $dashboard_steps AND NOT isnan(value)
QUALIFY t = max(t) OVER (PARTITION BY panel, currency, job, instance, labels)
