WITH closes AS MATERIALIZED ($closing_rows), trades AS MATERIALIZED (
    SELECT quote_id, symbol, trade_dt, exp_dt, opt_type, strike, mid AS entry_mid FROM ($closing_analytics) WHERE otm
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_dt, exp_dt, opt_type ORDER BY abs(abs(delta) - 25), strike) = 1
), endings AS (
    SELECT t.quote_id, CASE WHEN mid <= entry_mid / 2 THEN 'target' WHEN mid >= 2 * entry_mid THEN 'stop'
                            ELSE 'open' END AS outcome, c.trade_dt AS exit_dt, mid AS exit_price
    FROM trades t JOIN closes c USING (symbol, exp_dt, opt_type, strike) WHERE c.trade_dt >= t.trade_dt
    UNION ALL
    SELECT quote_id, 'expired', exp_dt, greatest(if(opt_type = 'C', spot - strike, strike - spot), 0)
    FROM trades JOIN (SELECT DISTINCT symbol, trade_dt AS exp_dt, spot FROM closes) USING (symbol, exp_dt)
)
SELECT *, (exit_dt - trade_dt)::INT AS days_held, 100 * (entry_mid - exit_price) AS pnl
FROM trades JOIN endings USING (quote_id)
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY outcome = 'open', outcome = 'expired',
                           if(outcome = 'open', trade_dt - exit_dt, exit_dt - trade_dt)) = 1
