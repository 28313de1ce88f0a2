SELECT quote_id, symbol, trade_dt, exp_dt, opt_type, undly_price, strike, mid, dealer, remark,
       pos_size, multiplier, dte, rf_rate, div_rate
FROM ($deep_quotes)
