WITH quotes AS MATERIALIZED ($typed_quotes), with_rate AS (
    SELECT symbol, trade_dt FROM quotes JOIN ($typed_rates) ON rate_dt = trade_dt WHERE mid <> 0
), steps AS (
    SELECT symbol, trade_dt, 1 AS step FROM quotes
    UNION ALL SELECT symbol, trade_dt, 2 FROM quotes WHERE mid <> 0
    UNION ALL SELECT symbol, trade_dt, 3 FROM with_rate
    UNION ALL SELECT q.symbol, trade_dt, 4 FROM with_rate q
              JOIN ($typed_dividends) d ON d.symbol = q.symbol AND div_year = year(trade_dt)
    UNION ALL SELECT symbol, trade_dt, 5 FROM ($deep_quotes)
)
SELECT symbol, trade_dt, count(*) FILTER (step = 1) AS raw_rows, count(*) FILTER (step = 2) AS with_mid,
       count(*) FILTER (step = 3) AS with_rate, count(*) FILTER (step = 4) AS with_dividend,
       count(*) FILTER (step = 5) AS kept_rows
FROM steps GROUP BY ALL
