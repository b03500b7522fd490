WITH parties AS (
    SELECT entity_id, CASE WHEN name <> '' THEN name WHEN permalink <> '' THEN permalink ELSE entity_id END AS label
    FROM venture_objects
)
SELECT buying.label AS buyer, count(*) AS deals, sum(price_amount)::DECIMAL(34, 4) AS total_price
FROM acquisitions, parties buying, parties bought
WHERE buying.entity_id = acquiring_object_id AND bought.entity_id = acquired_object_id
GROUP BY ALL
ORDER BY deals DESC, buyer
LIMIT 20
