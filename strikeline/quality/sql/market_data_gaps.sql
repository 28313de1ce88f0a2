WITH quoted AS (
    SELECT symbol, trade_dt, count(*) AS quote_rows FROM ($typed_quotes)
    WHERE symbol IS NOT NULL AND trade_dt IS NOT NULL AND mid <> 0 GROUP BY ALL
), matched AS (
    SELECT q.*, 'rate' AS kind, count(rate_dt) AS source_rows, count(r_1m + r_12m) AS filled
    FROM quoted q LEFT JOIN ($typed_rates) ON rate_dt = trade_dt GROUP BY ALL
    UNION ALL
    SELECT q.*, 'dividend', count(div_year), count(div_value)
    FROM quoted q LEFT JOIN ($typed_dividends) d ON d.symbol = q.symbol AND div_year = year(trade_dt) GROUP BY ALL
)
SELECT symbol, trade_dt, 'no_' || kind AS problem, source_rows, quote_rows FROM matched WHERE source_rows = 0
UNION ALL SELECT symbol, trade_dt, 'repeated_' || kind, source_rows, quote_rows FROM matched WHERE source_rows > 1
UNION ALL SELECT symbol, trade_dt, 'empty_' || kind, source_rows, quote_rows FROM matched WHERE filled < source_rows
