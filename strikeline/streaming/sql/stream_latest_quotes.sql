SELECT symbol, exp_dt, opt_type, strike, trade_dt, quote_id, sent_at, undly_price, mid,
       min(trade_dt) OVER contract AS first_trade_dt
FROM ($usable_quotes)
WINDOW contract AS (PARTITION BY symbol, exp_dt, opt_type, strike)
QUALIFY row_number() OVER (contract ORDER BY trade_dt DESC, sent_at DESC, quote_id DESC) = 1
