-- The rows of option_quotes with readable values typed and the others null.
SELECT * EXCLUDE (dates, prices)
         REPLACE (dates[1] AS trade_dt, dates[2] AS exp_dt, prices[1] AS undly_price, prices[2] AS strike,
                  prices[3] AS mid, prices[4] AS bid, prices[5] AS ask),
       (dates[2] - dates[1])::INT AS dte
FROM (
    SELECT *, list_transform([trade_dt, exp_dt], $read_compact_date) AS dates,
              list_transform([undly_price, strike, mid, bid, ask], $read_number) AS prices
    FROM option_quotes
)
