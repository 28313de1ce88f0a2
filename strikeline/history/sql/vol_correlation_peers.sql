WITH moves AS MATERIALIZED (
    SELECT symbol, trade_dt, lag(trade_dt) OVER series AS prev_dt, iv30 - lag(iv30) OVER series AS change
    FROM ($constant_maturity_vol) WINDOW series AS (PARTITION BY symbol ORDER BY trade_dt)
), pairs AS (
    SELECT a.symbol, b.symbol AS peer_symbol, count(*) AS shared_count, corr(a.change, b.change) AS correlation
    FROM moves a JOIN moves b USING (trade_dt, prev_dt)
    WHERE a.symbol <> b.symbol GROUP BY ALL
    HAVING count(*) >= 3 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 6) DESC, peer_symbol))::INT AS peer_rank,
       peer_symbol, shared_count, correlation
FROM pairs QUALIFY peer_rank <= 5
