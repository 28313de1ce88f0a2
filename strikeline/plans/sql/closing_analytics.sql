SELECT quote_id, symbol, trade_dt, exp_dt, opt_type, undly_price, strike, mid, dte, rf_rate, div_rate,
       iv, delta, gamma, vega, theta, spot, otm
FROM ($solved_closing_rows)
