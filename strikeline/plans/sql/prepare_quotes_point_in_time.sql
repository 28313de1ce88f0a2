WITH quotes AS (
    SELECT DISTINCT quote_id, symbol, trade_dt, dte FROM ($typed_quotes)
    WHERE symbol IS NOT NULL AND dte IS NOT NULL AND mid <> 0
), curves AS (
    SELECT * FROM ($typed_rates) WHERE rate_dt IS NOT NULL AND r_1m IS NOT NULL AND r_12m IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rate_dt ORDER BY r_1m DESC, r_12m DESC) = 1
), yields AS (
    SELECT symbol, div_dt, max(div_value) AS div_rate FROM ($typed_dividends)
    WHERE div_dt IS NOT NULL AND div_value IS NOT NULL GROUP BY ALL
)
SELECT q.*, rate_dt, (r_1m + (dte - 30) * (r_12m - r_1m) / 330) / 100 AS rf_rate, div_dt, div_rate
FROM quotes q
ASOF LEFT JOIN curves c ON q.trade_dt >= c.rate_dt
ASOF LEFT JOIN yields y ON q.symbol = y.symbol AND q.trade_dt >= y.div_dt
