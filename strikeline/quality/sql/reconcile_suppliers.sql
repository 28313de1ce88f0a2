WITH supplied AS (
    SELECT symbol, trade_dt, exp_dt, opt_type, strike, file_id, mid AS file_mid
    FROM ($ingest_quote_files) JOIN quote_files USING (file_id)
    WHERE symbol IS NOT NULL AND exp_dt >= trade_dt AND opt_type IN ('C', 'P')
      AND undly_price > 0 AND strike > 0 AND mid > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_dt, exp_dt, opt_type, strike
                               ORDER BY sent_at DESC, file_id DESC, mid DESC) = 1
)
SELECT symbol, trade_dt, exp_dt, opt_type, strike,
       CASE WHEN file_mid IS NULL THEN 'feed_only' WHEN mid IS NULL THEN 'file_only'
            WHEN abs(file_mid - mid) > greatest(0.05, 0.02 * mid) + 1e-6 THEN 'price_break' ELSE 'agreed' END AS status,
       quote_id, mid AS feed_mid, file_id, file_mid, file_mid - mid AS mid_gap
FROM ($closing_rows) FULL JOIN supplied USING (symbol, trade_dt, exp_dt, opt_type, strike)
