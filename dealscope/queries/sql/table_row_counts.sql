SELECT unnest(['objects', 'funding_rounds', 'investments', 'acquisitions', 'ipos']) AS table_name,
       unnest([
           (SELECT count(*) FROM venture_objects), (SELECT count(*) FROM funding_rounds),
           (SELECT count(*) FROM investments), (SELECT count(*) FROM acquisitions), (SELECT count(*) FROM ipos)
       ]) AS row_count
