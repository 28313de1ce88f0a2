WITH last_quotes AS (
    SELECT * FROM ($usable_quotes) WHERE 0 <= bid AND bid <= ask AND ask > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_dt, exp_dt, opt_type, strike, dealer
                               ORDER BY sent_at DESC, quote_id DESC) = 1
)
SELECT symbol, trade_dt, exp_dt, opt_type, strike, count(*) AS dealer_count,
       max(bid) AS best_bid, first(dealer ORDER BY bid DESC, sent_at, quote_id) AS bid_dealer,
       min(ask) AS best_ask, first(dealer ORDER BY ask, sent_at, quote_id) AS ask_dealer,
       ['normal', 'locked', 'crossed'][2 + sign(best_bid - best_ask)] AS market_state
FROM last_quotes GROUP BY symbol, trade_dt, exp_dt, opt_type, strike
