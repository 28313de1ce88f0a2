SELECT position_id, book_id, as_of, quote_id, (as_of - trade_dt)::INT AS quote_age, mid,
       mid * pos_size * multiplier AS market_value, fairvalue * pos_size * multiplier AS model_value,
       model_value - market_value AS valuation_gap
FROM ($valued_positions) lot
LEFT JOIN ($closing_rows) q ON q.symbol = lot.symbol AND q.exp_dt = lot.exp_dt AND q.opt_type = lot.opt_type
                           AND q.strike = lot.strike AND trade_dt <= as_of
QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY trade_dt DESC) = 1
