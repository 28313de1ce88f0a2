-- Each contract's closing quote of the day with all its columns, and the day's spot.
WITH latest AS MATERIALIZED (
    SELECT *, count(DISTINCT quote_id) OVER contract_day AS quote_count
    FROM ($usable_quotes)
    WINDOW contract_day AS (PARTITION BY symbol, trade_dt, exp_dt, opt_type, strike)
    QUALIFY row_number() OVER (contract_day ORDER BY sent_at DESC, quote_id DESC) = 1
)
SELECT * FROM latest JOIN (
    SELECT symbol, trade_dt, list(undly_price ORDER BY undly_price)[(count(*) + 1) // 2] AS spot
    FROM latest GROUP BY ALL
) USING (symbol, trade_dt)
