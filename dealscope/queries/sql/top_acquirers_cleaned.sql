WITH parties AS (
    SELECT lower(replace(id, chr(160), '')) AS cleaned,
           CASE WHEN name <> '' THEN name WHEN permalink <> '' THEN permalink ELSE id END AS label
    FROM venture_objects
)
SELECT buying.label AS buyer, count(*) AS deals, sum(price_amount)::DECIMAL(34, 4) AS total_price
FROM acquisitions, parties buying, parties bought
WHERE buying.cleaned = lower(replace(trim(acquiring_object_id, ' '), chr(160), ''))
  AND bought.cleaned = lower(replace(trim(acquired_object_id, ' '), chr(160), ''))
GROUP BY ALL
ORDER BY deals DESC, buyer
LIMIT 20
