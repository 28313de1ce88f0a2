WITH moves AS (
    SELECT *, lag(trade_dt) OVER series AS prev_dt, ln(spot / lag(spot) OVER series) AS log_return
    FROM ($daily_spots) WINDOW series AS (PARTITION BY symbol ORDER BY trade_dt)
)
SELECT *, count(log_return) OVER recent AS return_count,
       sqrt(365 * sum(log_return * log_return) OVER recent / (trade_dt - min(prev_dt) OVER recent)) AS realized_vol
FROM moves WINDOW recent AS (PARTITION BY symbol ORDER BY trade_dt ROWS 21 PRECEDING)
