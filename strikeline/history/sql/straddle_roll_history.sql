WITH RECURSIVE closes AS MATERIALIZED ($closing_rows), offers AS MATERIALIZED (
    SELECT symbol, trade_dt AS open_dt, exp_dt, strike, c.mid + p.mid AS premium
    FROM closes c JOIN closes p USING (symbol, trade_dt, exp_dt, strike)
    WHERE c.opt_type = 'C' AND p.opt_type = 'P' AND c.dte > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_dt ORDER BY exp_dt, abs(strike - c.spot), strike) = 1
), trades AS (
    SELECT 1 AS trade_no, * FROM offers QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY open_dt) = 1
    UNION ALL
    SELECT trade_no + 1, o.* FROM trades t JOIN offers o ON o.symbol = t.symbol AND o.open_dt >= t.exp_dt
    QUALIFY row_number() OVER (PARTITION BY o.symbol ORDER BY o.open_dt) = 1
)
SELECT t.symbol, trade_no, open_dt, exp_dt, strike, premium, spot AS settle_spot,
       100 * (premium - abs(spot - strike)) AS pnl,
       sum(coalesce(pnl, 0)) OVER (PARTITION BY t.symbol ORDER BY trade_no) AS running_pnl
FROM trades t
LEFT JOIN (SELECT DISTINCT symbol, trade_dt, spot FROM closes) s ON s.symbol = t.symbol AND s.trade_dt = t.exp_dt
