SELECT symbol, trade_dt, exp_dt, opt_type, dte, count(*) AS chain_size, count(DISTINCT quote_id) AS quote_count,
       count(DISTINCT strike) AS strike_count, count(*) >= 40 AS kept
FROM ($paired_quotes)
GROUP BY symbol, trade_dt, exp_dt, opt_type, dte
