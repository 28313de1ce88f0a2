SELECT symbol, trade_dt, exp_dt, opt_type, strike, quote_id, undly_price, mid, bid, ask, volume, open_int,
       quote_count, spot
FROM ($closing_rows)
