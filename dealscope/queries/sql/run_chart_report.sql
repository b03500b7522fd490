WITH cells (sheet, column_name, number, text) AS (
    SELECT 'investor_types', unnest(['investor_type', 'deals']), unnest([NULL, deals::DOUBLE]), unnest([investor_type])
    FROM $deals_by_investor_type
    UNION ALL
    SELECT 'top_buyers', unnest(['buyer', 'deals']), unnest([NULL, deals]), unnest([buyer]) FROM $top_buyers
    UNION ALL
    SELECT 'countries_2005_2015', unnest(['country', 'raised_usd']), unnest([NULL, raised_usd]), unnest([country])
    FROM $top_countries_raised
    UNION ALL
    SELECT 'top_inv_by_year', unnest(['investor', 'year', 'raised_usd']),
           unnest([NULL, year, raised_usd]), unnest([investor])
    FROM $top_investors_by_year
    UNION ALL
    SELECT 'seriesA_USA', 'raised_amount_usd', raised_amount_usd, NULL FROM $series_a_amounts
    UNION ALL
    SELECT 'funding_vs_acq', unnest(['company_name', 'total_raised', 'acquisitions_as_target']),
           unnest([NULL, total_raised, acquisitions_as_target]), unnest([company_name])
    FROM $funding_vs_acquisitions
), sheets (sheet, names) AS (
    VALUES ('investor_types', ['investor_type', 'deals']), ('top_buyers', ['buyer', 'deals']),
           ('countries_2005_2015', ['country', 'raised_usd']), ('top_inv_by_year', ['year', 'investor', 'raised_usd']),
           ('seriesA_USA', ['raised_amount_usd']),
           ('funding_vs_acq', ['company_name', 'total_raised', 'acquisitions_as_target'])
)
SELECT sheet, column_name, count(cells.sheet) AS row_count,
       count(*) FILTER (
           number IS NOT NULL OR regexp_full_match(replace(text, ',', ''), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
       ) > 0 AS is_numeric,
       min(number) AS min_value, median(number) AS median_value, max(number) AS max_value
FROM (SELECT sheet, unnest(names) AS column_name FROM sheets)
LEFT JOIN cells USING (sheet, column_name)
GROUP BY sheet, column_name
