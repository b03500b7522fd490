SELECT year, investor, sum(raised_amount_usd)::DECIMAL(34, 4) AS raised_usd
FROM $deals_of_stored_investors
WHERE investor_id IN (
    SELECT investor_object_id
    FROM investments
    JOIN funding_rounds USING (funding_round_id)
    GROUP BY investor_object_id
    ORDER BY count(*) DESC, investor_object_id NULLS LAST
    LIMIT 5
)
GROUP BY ALL
