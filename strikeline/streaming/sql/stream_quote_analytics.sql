WITH once_each AS MATERIALIZED (SELECT DISTINCT ON (quote_id) * FROM option_quotes),
     prepared AS (WITH option_quotes AS (FROM once_each) SELECT * FROM ($paired_quotes)),
     solved AS ($solved_rows)
SELECT quote_id, symbol, trade_dt, exp_dt, opt_type, undly_price, strike, mid, dte, rf_rate, div_rate,
       iv, iv_status, delta, gamma, vega, theta
FROM ($textbook_measures)
