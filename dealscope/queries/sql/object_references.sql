SELECT 'funding_rounds' AS table_name, 'object_id' AS column_name, object_id AS reference FROM funding_rounds
UNION ALL SELECT 'investments', 'funded_object_id', funded_object_id FROM investments
UNION ALL SELECT 'investments', 'investor_object_id', investor_object_id FROM investments
UNION ALL SELECT 'acquisitions', 'acquiring_object_id', acquiring_object_id FROM acquisitions
UNION ALL SELECT 'acquisitions', 'acquired_object_id', acquired_object_id FROM acquisitions
UNION ALL SELECT 'ipos', 'object_id', object_id FROM ipos
