SELECT check_name, value,
       CASE check_name WHEN 'join_rows_now' THEN value > 0 WHEN 'blanks_left' THEN value = 0 END AS passed
FROM (
    SELECT 'rows_' || table_name AS check_name, row_count AS value FROM $table_row_counts
    UNION ALL VALUES
        ('bad_acq_buyers',
         (SELECT count(*) FROM acquisitions ANTI JOIN venture_objects ON entity_id = acquiring_object_id)),
        ('bad_acq_targets',
         (SELECT count(*) FROM acquisitions ANTI JOIN venture_objects ON entity_id = acquired_object_id)),
        ('bad_acq_buyers_by_id',
         (SELECT count(*) FROM acquisitions ANTI JOIN venture_objects v ON v.id = acquiring_object_id)),
        ('bad_acq_targets_by_id',
         (SELECT count(*) FROM acquisitions ANTI JOIN venture_objects v ON v.id = acquired_object_id)),
        ('bad_invest_round', (SELECT count(*) FROM investments ANTI JOIN funding_rounds USING (funding_round_id))),
        ('null_founded_at', (SELECT count(*) - count(founded_at) FROM venture_objects)),
        ('null_funding_total_usd', (SELECT count(*) - count(funding_total_usd) FROM venture_objects)),
        ('join_rows_now', (SELECT count(*) FROM funding_rounds JOIN venture_objects ON entity_id = object_id)),
        ('blanks_left', (SELECT count(*) FROM $investor_deals WHERE coalesce(investor_name, '') = ''))
)
