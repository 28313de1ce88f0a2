SELECT dealer, to_timestamp(floor(epoch_us(sent_at) / 900e6) * 900) AS window_start, count(*) AS quote_count,
       count(*) FILTER (quote_id NOT IN (SELECT quote_id FROM ($usable_quotes))) AS unusable_count,
       count(*) FILTER (mid = 0) AS zero_mid_count,
       count(*) FILTER (make_timestamp(epoch_us(sent_at))::DATE > trade_dt) AS late_count
FROM (SELECT DISTINCT ON (quote_id) * FROM ($typed_quotes))
GROUP BY dealer, window_start
