SELECT * FROM (
    SELECT quote_id, symbol, trade_dt, exp_dt, opt_type, undly_price, strike, mid,
           concat_ws(',',
               if(symbol IS NULL, 'no_symbol', NULL),
               if(dates[1] IS NULL, 'bad_trade_dt', NULL),
               if(dates[2] IS NULL, 'bad_exp_dt', NULL),
               if(dates[2] <= dates[1], 'expired', NULL),
               if(opt_type IN ('C', 'P'), NULL, 'bad_type'),
               if(prices[1] > 0, NULL, 'bad_undly_price'),
               if(prices[2] > 0, NULL, 'bad_strike'),
               if(prices[3] >= 0, NULL, 'bad_mid'),
               if(prices[3] = 0, 'zero_mid', NULL)) AS reasons
    FROM (
        SELECT *, list_transform([trade_dt, exp_dt], $read_compact_date) AS dates,
                  list_transform([undly_price, strike, mid], $read_number) AS prices
        FROM option_quotes
    )
)
WHERE reasons <> ''
