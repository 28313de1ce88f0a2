WITH closes AS MATERIALIZED ($solved_closing_rows)
SELECT c.symbol, c.trade_dt, c.exp_dt, c.opt_type, c.strike, p.trade_dt AS prev_dt,
       100 * (c.mid - p.mid) AS actual_pnl, p.delta * (c.spot - p.spot) AS delta_pnl,
       p.gamma * pow(c.spot - p.spot, 2) / 2 AS gamma_pnl, p.vega * 100 * (c.iv - p.iv) AS vega_pnl,
       p.theta * (c.trade_dt - p.trade_dt) AS theta_pnl,
       actual_pnl - (delta_pnl + gamma_pnl + vega_pnl + theta_pnl) AS unexplained
FROM closes c ASOF JOIN closes p
  ON p.symbol = c.symbol AND p.exp_dt = c.exp_dt AND p.opt_type = c.opt_type AND p.strike = c.strike
 AND c.trade_dt > p.trade_dt
