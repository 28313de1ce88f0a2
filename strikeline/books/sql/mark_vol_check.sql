WITH lots AS MATERIALIZED ($valued_positions), around AS (
    SELECT position_id, max([p.strike, p.iv]) FILTER (p.strike <= lot.strike) AS a,
           min([p.strike, p.iv]) FILTER (p.strike >= lot.strike) AS b
    FROM lots lot JOIN ($smile_points) p ON p.symbol = lot.symbol AND trade_dt = as_of AND p.exp_dt = lot.exp_dt
    GROUP BY ALL
), solved AS (
    SELECT position_id, book_id, as_of, symbol, vol, opt_type, undly_price, strike, dte, rf_rate, div_rate,
           pos_size, multiplier, fairvalue AS marked_value,
           if(a = b, a[2], a[2] + (b[2] - a[2]) * (strike - a[1]) / (b[1] - a[1])) AS market_vol,
           if(valid, market_vol, NULL) AS iv
    FROM lots LEFT JOIN around USING (position_id)
)
SELECT position_id, book_id, as_of, symbol, vol, market_vol, vol - market_vol AS vol_gap,
       (marked_value - fairvalue) * pos_size * multiplier AS overstatement
FROM ($textbook_measures)
