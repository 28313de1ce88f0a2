WITH around AS (
    SELECT symbol, trade_dt, exp_dt, opt_type,
           first([abs(delta), iv] ORDER BY abs(delta) DESC, strike) FILTER (abs(delta) <= 25) AS a,
           first([abs(delta), iv] ORDER BY abs(delta), strike) FILTER (abs(delta) >= 25) AS b
    FROM ($smile_points) GROUP BY ALL
), wings AS (
    SELECT *, if(a[1] = b[1], a[2], a[2] + (b[2] - a[2]) * (25 - a[1]) / (b[1] - a[1])) AS iv25 FROM around
)
SELECT symbol, trade_dt, exp_dt, atm_iv,
       max(iv25) FILTER (opt_type = 'C') AS call_iv25, max(iv25) FILTER (opt_type = 'P') AS put_iv25,
       call_iv25 - put_iv25 AS risk_reversal, (call_iv25 + put_iv25) / 2 - atm_iv AS butterfly
FROM ($atm_term_structure) JOIN wings USING (symbol, trade_dt, exp_dt)
GROUP BY symbol, trade_dt, exp_dt, atm_iv
