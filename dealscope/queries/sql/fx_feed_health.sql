SELECT panel, job, instance, labels, t, if(ends_with(panel, '_age'), epoch(t) - value, value) AS value
FROM $carried_values
JOIN (
    VALUES ('api_ok', 'fx_api_request_success'), ('api_latency', 'fx_api_request_latency_seconds'),
           ('rates_count', 'fx_rate_count'), ('scrape_age', 'fx_exporter_scrape_timestamp'),
           ('data_age', 'fx_api_last_update_unix')
) panels (panel, metric) USING (metric)
