SELECT table_name, column_name, reference, count(*) AS row_count
FROM $object_references
ANTI JOIN (SELECT unnest([id, entity_id]) AS known FROM venture_objects) ON known = trim(reference, ' ')
GROUP BY ALL
UNION ALL
SELECT 'investments', 'funding_round_id', funding_round_id, count(*)
FROM investments ANTI JOIN funding_rounds USING (funding_round_id)
GROUP BY funding_round_id
