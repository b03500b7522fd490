WITH known AS (
    SELECT id, entity_id, lower(replace(trim(id, ' '), chr(160), '')) AS cleaned,
           lower(regexp_replace(replace(trim(id, ' '), chr(160), ''), '[\x00-\x1F\x7F]', '', 'g')) AS normalised
    FROM venture_objects
), held AS (
    SELECT *, true AS present, lower(replace(trim(reference, ' '), chr(160), '')) AS cleaned,
           lower(regexp_replace(replace(trim(reference, ' '), chr(160), ''), '[\x00-\x1F\x7F]', '', 'g')) AS normalised
    FROM $object_references
), reference_columns (table_name, column_name) AS (
    VALUES ('funding_rounds', 'object_id'), ('investments', 'funded_object_id'), ('investments', 'investor_object_id'),
           ('acquisitions', 'acquiring_object_id'), ('acquisitions', 'acquired_object_id'), ('ipos', 'object_id')
)
SELECT table_name, column_name, count(present) AS total,
       count(*) FILTER (reference IN (SELECT id FROM known)) AS by_id,
       count(*) FILTER (reference IN (SELECT entity_id FROM known)) AS by_entity,
       count(*) FILTER (trim(reference, ' ') IN (SELECT entity_id FROM known)) AS by_entity_trimmed,
       count(*) FILTER (reference IN (SELECT unnest([id, entity_id]) FROM known)) AS by_either,
       count(*) FILTER (cleaned IN (SELECT cleaned FROM known)) AS by_clean,
       count(*) FILTER (normalised IN (SELECT normalised FROM known)) AS by_norm
FROM reference_columns
LEFT JOIN held USING (table_name, column_name)
GROUP BY table_name, column_name
