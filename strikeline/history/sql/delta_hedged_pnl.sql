WITH periods AS MATERIALIZED (
    SELECT *, sum(actual_pnl - delta_pnl) OVER (PARTITION BY symbol, exp_dt, opt_type, strike ORDER BY trade_dt) AS gain
    FROM ($pnl_explain)
), falls AS (
    SELECT symbol, exp_dt, opt_type, strike, max(greatest(a.gain, 0) - b.gain) AS max_drawdown
    FROM periods a JOIN periods b USING (symbol, exp_dt, opt_type, strike) WHERE a.trade_dt <= b.trade_dt GROUP BY ALL
)
SELECT symbol, exp_dt, opt_type, strike, min(prev_dt) AS first_dt, max(trade_dt) AS last_dt, count(*) AS period_count,
       sum(actual_pnl) AS option_pnl, -sum(delta_pnl) AS hedge_pnl, sum(actual_pnl - delta_pnl) AS hedged_pnl,
       max_drawdown
FROM periods JOIN falls USING (symbol, exp_dt, opt_type, strike) GROUP BY ALL
