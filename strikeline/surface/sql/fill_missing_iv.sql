WITH closes AS MATERIALIZED ($solved_closing_rows), around AS (
    SELECT q.quote_id, symbol, trade_dt, exp_dt, q.opt_type, q.strike,
           max([p.strike, p.iv]) FILTER (p.strike <= q.strike) AS a,
           min([p.strike, p.iv]) FILTER (p.strike > q.strike) AS b
    FROM ($closing_rows) q LEFT JOIN (SELECT * FROM closes WHERE otm) p USING (symbol, trade_dt, exp_dt)
    WHERE q.dte > 0 AND q.quote_id NOT IN (SELECT quote_id FROM closes)
    GROUP BY ALL
)
SELECT * EXCLUDE (a, b),
       CASE WHEN a[1] = strike THEN 'same_strike' WHEN a IS NULL AND b IS NULL THEN 'none'
            WHEN a IS NULL OR b IS NULL THEN 'edge' ELSE 'between' END AS fill_kind,
       coalesce(a[2] + (b[2] - a[2]) * (strike - a[1]) / (b[1] - a[1]), a[2], b[2]) AS filled_iv
FROM around
