WITH risk AS (
    SELECT book_id, as_of, symbol, sum(delta) AS delta, sum(gamma) AS gamma, sum(vega) AS vega
    FROM ($valued_positions) WHERE valid AND symbol IS NOT NULL GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT symbol, trade_dt AS as_of, exp_dt, quote_id, delta, gamma, vega
    FROM ($closing_analytics) WHERE otm AND opt_type = 'C'
    QUALIFY strike = min(strike) OVER (PARTITION BY symbol, trade_dt, exp_dt)
), n AS MATERIALIZED (
    FROM candidates QUALIFY exp_dt = min(exp_dt) OVER (PARTITION BY symbol, as_of)
), f AS (
    SELECT c.* FROM candidates c JOIN n USING (symbol, as_of) WHERE c.vega / c.gamma > 1.1 * (n.vega / n.gamma)
    QUALIFY c.exp_dt = max(c.exp_dt) OVER (PARTITION BY symbol, as_of)
)
SELECT r.*, n.quote_id AS near_quote_id,
       coalesce((r.vega * f.gamma - r.gamma * f.vega) / (n.gamma * f.vega - f.gamma * n.vega),
                -r.gamma / n.gamma, 0) AS near_contracts,
       f.quote_id AS far_quote_id, coalesce(-(r.vega + near_contracts * n.vega) / f.vega, 0) AS far_contracts,
       -(r.delta + coalesce(near_contracts * n.delta, 0) + coalesce(far_contracts * f.delta, 0)) AS hedge_shares,
       if(f.quote_id IS NULL, r.vega + coalesce(near_contracts * n.vega, 0), 0) AS residual_vega
FROM risk r LEFT JOIN n USING (symbol, as_of) LEFT JOIN f USING (symbol, as_of)
