WITH closes AS MATERIALIZED ($solved_closing_rows)
SELECT symbol, trade_dt, exp_dt, strike, c.mid AS call_mid, p.mid AS put_mid, c.iv AS call_iv, p.iv AS put_iv,
       c.spot * exp(-c.div_rate * c.dte / 365) - strike * exp(-c.rf_rate * c.dte / 365) AS parity_value,
       c.mid - p.mid - parity_value AS parity_gap, c.iv - p.iv AS iv_gap
FROM closes c JOIN closes p USING (symbol, trade_dt, exp_dt, strike)
WHERE c.opt_type = 'C' AND p.opt_type = 'P'
