SELECT funding_round_type, rounds_cnt, avg_usd FROM $round_stats_by_type
