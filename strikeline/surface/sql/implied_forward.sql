WITH closes AS MATERIALIZED ($solved_closing_rows), pairs AS (
    SELECT c.*, strike + (c.mid - p.mid) * exp(c.rf_rate * c.dte / 365) AS forward_value
    FROM closes c JOIN closes p USING (symbol, trade_dt, exp_dt, strike)
    WHERE c.opt_type = 'C' AND p.opt_type = 'P'
)
SELECT symbol, trade_dt, exp_dt, count(*) AS pair_count, spot, median(forward_value) AS forward_price,
       median(rf_rate - ln(forward_value / spot) * 365 / dte) AS implied_yield, median(div_rate) AS div_rate
FROM pairs WHERE forward_value > 0 GROUP BY ALL
