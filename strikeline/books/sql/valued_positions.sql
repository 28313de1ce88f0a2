-- Every lot with its marks as model inputs, and its measures.
WITH solved AS (
    SELECT *, mark_spot AS undly_price, mark_rate AS rf_rate, mark_yield AS div_rate, (exp_dt - as_of)::INT AS dte,
           CASE WHEN mark_vol = 0 THEN 0.0001 WHEN isfinite(mark_vol) THEN mark_vol END AS vol,
           coalesce(isfinite(mark_spot) AND isfinite(strike) AND isfinite(mark_rate) AND isfinite(mark_yield)
                    AND pos_size IS NOT NULL AND multiplier IS NOT NULL
                    AND mark_spot > 0 AND strike > 0 AND dte > 0 AND vol > 0, false) AS valid,
           if(valid, vol, NULL) AS iv
    FROM option_positions
)
SELECT * FROM ($textbook_measures)
