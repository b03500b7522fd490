SELECT 0::BIGINT AS line_no, 'entity_id,name,total_raised_usd' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY total_raised_usd DESC NULLS LAST, entity_id),
       array_to_string([
           if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
           FOR field IN [entity_id, name, total_raised_usd::VARCHAR]
       ], ',')
FROM $company_funding
