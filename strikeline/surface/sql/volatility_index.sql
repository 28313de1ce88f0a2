WITH expiries AS MATERIALIZED (SELECT *, fair_variance * dte AS w FROM ($model_free_vol) WHERE fair_variance >= 0)
SELECT symbol, trade_dt, a.exp_dt AS near_exp_dt, b.exp_dt AS next_exp_dt,
       100 * sqrt(if(a.dte = b.dte, a.w, (a.w * (b.dte - 30) + b.w * (30 - a.dte)) / (b.dte - a.dte)) / 30)
           AS index_level
FROM expiries a JOIN expiries b USING (symbol, trade_dt)
WHERE a.dte <= 30 AND b.dte >= 30
QUALIFY row_number() OVER (PARTITION BY symbol, trade_dt ORDER BY b.dte - a.dte) = 1
