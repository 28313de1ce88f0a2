SELECT symbol, exp_dt, opt_type, strike, min(trade_dt) AS first_dt, max(trade_dt) AS last_dt,
       count(*) AS quoted_days, mid, min(spot) AS spot_low, max(spot) AS spot_high
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, exp_dt, opt_type, strike ORDER BY trade_dt)
              - row_number() OVER (PARTITION BY symbol, exp_dt, opt_type, strike, mid ORDER BY trade_dt) AS run
    FROM ($closing_rows)
)
GROUP BY symbol, exp_dt, opt_type, strike, mid, run
HAVING count(*) >= 3 AND count(DISTINCT spot) > 1
