SELECT if(opt_type = 'C', 'call', 'put') AS side,
       CASE WHEN dte < 30 THEN 'short' WHEN dte > 360 THEN 'long' ELSE 'middle' END AS term,
       CASE WHEN NOT coalesce(strike > 0 AND undly_price > 0, false) THEN 'unknown'
            WHEN strike / undly_price < 0.95 THEN 'low'
            WHEN strike / undly_price > 1.05 THEN 'high' ELSE 'near' END AS moneyness,
       count(*) AS row_count,
       count(*) FILTER (iv_status = 'ok') AS ok_rows,
       count(*) FILTER (iv_status = 'invalid_input') AS invalid_input_rows,
       count(*) FILTER (iv_status = 'below_bound') AS below_bound_rows,
       count(*) FILTER (iv_status = 'above_bound') AS above_bound_rows,
       count(*) FILTER (iv_status = 'out_of_bracket') AS out_of_bracket_rows,
       avg(iv) AS mean_iv
FROM ($implied_vol) GROUP BY ALL
