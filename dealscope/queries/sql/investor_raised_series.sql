SELECT investor_id, investor, list(year ORDER BY year) AS years, list(total ORDER BY year) AS raised_usd
FROM (
    SELECT investor_id, investor, year, sum(raised_amount_usd)::DECIMAL(34, 4) AS total
    FROM $deals_of_stored_investors
    WHERE year IS NOT NULL AND raised_amount_usd IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
