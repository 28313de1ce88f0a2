WITH points AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_dt, exp_dt ORDER BY strike) AS place FROM ($smile_points)
)
SELECT p.quote_id, symbol, trade_dt, exp_dt, p.opt_type, p.strike, p.iv,
       median(n.iv) AS neighbour_iv, p.iv / median(n.iv) AS iv_ratio
FROM points p JOIN points n USING (symbol, trade_dt, exp_dt)
WHERE abs(n.place - p.place) BETWEEN 1 AND 3
GROUP BY p.quote_id, symbol, trade_dt, exp_dt, p.opt_type, p.strike, p.iv
HAVING count(*) FILTER (n.place < p.place) >= 2 AND count(*) FILTER (n.place > p.place) >= 2
   AND iv_ratio NOT BETWEEN 0.8 AND 1.2
