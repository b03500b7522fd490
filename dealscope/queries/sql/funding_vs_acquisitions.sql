SELECT company_id, company_name, sum(raised_amount_usd)::DECIMAL(34, 4) AS total_raised,
       (
           SELECT count(*) FROM acquisitions
           WHERE acquired_object_id = company_id AND acquiring_object_id IN (SELECT id FROM venture_objects)
       ) AS acquisitions_as_target
FROM $rounds_by_either_key
GROUP BY company_id, company_name
HAVING total_raised > 0
