WITH legs AS MATERIALIZED (
    SELECT * FROM ($closing_rows)
    WHERE if(opt_type = 'C', strike >= spot, strike < spot) AND dte > 0 AND 0 < bid AND bid <= ask
), spreads AS (
    SELECT symbol, trade_dt, exp_dt, opt_type, s.strike AS short_strike, l.strike AS long_strike,
           s.bid - l.ask AS credit, abs(s.strike - l.strike) - credit AS max_loss, credit / max_loss AS reward_ratio
    FROM legs s JOIN legs l USING (symbol, trade_dt, exp_dt, opt_type)
    WHERE if(opt_type = 'C', s.strike < l.strike, s.strike > l.strike) AND credit > 0.000001 AND max_loss > 0.000001
)
SELECT symbol, trade_dt, exp_dt, opt_type,
       (row_number() OVER (PARTITION BY symbol, trade_dt, exp_dt, opt_type
                           ORDER BY round(reward_ratio, 9) DESC, short_strike, long_strike))::INT AS spread_rank,
       short_strike, long_strike, credit, max_loss, reward_ratio
FROM spreads QUALIFY spread_rank <= 3
