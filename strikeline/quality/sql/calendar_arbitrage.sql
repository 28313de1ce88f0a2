WITH points AS MATERIALIZED ($smile_points), following_smile AS (
    SELECT *, lead(exp_dt) OVER (PARTITION BY symbol, trade_dt ORDER BY exp_dt) AS next_exp_dt
    FROM (SELECT DISTINCT symbol, trade_dt, exp_dt FROM points)
), probes AS (
    SELECT * FROM points JOIN following_smile USING (symbol, trade_dt, exp_dt)
)
SELECT p.quote_id, p.symbol, p.trade_dt, p.exp_dt, p.opt_type, p.strike, p.next_exp_dt, p.total_var,
       a.total_var + if(a.k = b.k, 0, (b.total_var - a.total_var) * (p.k - a.k) / (b.k - a.k)) AS next_total_var
FROM probes p
ASOF JOIN points a ON a.symbol = p.symbol AND a.trade_dt = p.trade_dt AND a.exp_dt = p.next_exp_dt AND p.k >= a.k
ASOF JOIN points b ON b.symbol = p.symbol AND b.trade_dt = p.trade_dt AND b.exp_dt = p.next_exp_dt AND p.k <= b.k
WHERE p.total_var - next_total_var > 0.000001
