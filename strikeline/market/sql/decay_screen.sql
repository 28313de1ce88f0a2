SELECT trade_dt, opt_type,
       (row_number() OVER (PARTITION BY trade_dt, opt_type ORDER BY round(decay_rate, 6), quote_id))::INT AS decay_rank,
       quote_id, symbol, exp_dt, strike, mid, iv, theta, decay_rate
FROM ($smile_points) WHERE volume > 0 AND bid > 0
QUALIFY decay_rank <= 20
