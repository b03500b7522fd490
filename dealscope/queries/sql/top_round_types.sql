SELECT funding_round_type, total_usd AS total_raised_usd FROM $round_stats_by_type WHERE total_rank <= 10
