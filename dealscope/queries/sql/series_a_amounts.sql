SELECT raised_amount_usd
FROM $rounds_by_either_key
JOIN investments USING (funding_round_id)
WHERE country = 'USA' AND raised_amount_usd > 0 AND regexp_full_match(funding_round_type, '(?is)series.a')
