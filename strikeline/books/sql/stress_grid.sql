WITH grid AS (
    SELECT *, unnest([-5, 0, 5, 10]) AS vol_shock_pts
    FROM (SELECT *, unnest([-20, -10, -5, 0, 5, 10, 20]) AS spot_shock_pct FROM ($valued_positions) WHERE valid)
), solved AS (
    SELECT book_id, as_of, spot_shock_pct, vol_shock_pts, opt_type, strike, dte, rf_rate, div_rate,
           pos_size, multiplier, fairvalue AS value_before,
           mark_spot * spot_shock_pct / 100 AS ds, greatest(vol + vol_shock_pts / 100, 0.0001) - vol AS dv,
           mark_spot + ds AS undly_price, greatest(vol + vol_shock_pts / 100, 0.0001) AS iv,
           delta * ds + gamma * ds * ds / 2 + 100 * (vega * dv + vanna * ds * dv + vomma * dv * dv / 2) AS predicted
    FROM grid
)
SELECT book_id, as_of, spot_shock_pct, vol_shock_pts,
       sum((fairvalue - value_before) * pos_size * multiplier) AS full_pnl, sum(predicted) AS greek_pnl
FROM ($textbook_measures) GROUP BY ALL
