SELECT date_trunc('second', msg_ts) AS second_start, count(DISTINCT tick_id) AS tick_count FROM live_ticks GROUP BY ALL
