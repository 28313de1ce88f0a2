-- The pairings in chains of 40 or more.
SELECT * FROM ($paired_quotes)
QUALIFY count(*) OVER (PARTITION BY symbol, trade_dt, exp_dt, opt_type) >= 40
