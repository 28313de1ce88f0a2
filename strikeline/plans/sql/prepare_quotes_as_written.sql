SELECT quote_id, symbol, trade_dt, exp_dt, opt_type, undly_price, strike, mid,
       pos_size, multiplier, dte, legacy_rates[1] AS rf_rate, legacy_rates[2] AS div_rate
FROM ($deep_quotes)
