-- Quotes of an unexpired call or put with three positive prices.
SELECT * FROM ($typed_quotes)
WHERE symbol IS NOT NULL AND dte >= 0 AND opt_type IN ('C', 'P') AND undly_price > 0 AND strike > 0 AND mid > 0
