WITH strikes AS MATERIALIZED (
    SELECT symbol, trade_dt, exp_dt, dte, strike, sum(if(opt_type = 'C', mid, -mid)) AS x
    FROM ($closing_rows) WHERE dte > 0 GROUP BY ALL HAVING count(*) = 2
)
SELECT symbol, trade_dt, exp_dt, dte, count(DISTINCT a.strike) + 1 AS strike_count,
       median((a.x - b.x) / (b.strike - a.strike)) AS discount_factor,
       CASE WHEN discount_factor > 0 THEN -ln(discount_factor) * 365 / dte END AS box_rate
FROM strikes a JOIN strikes b USING (symbol, trade_dt, exp_dt, dte)
WHERE a.strike < b.strike
GROUP BY symbol, trade_dt, exp_dt, dte
