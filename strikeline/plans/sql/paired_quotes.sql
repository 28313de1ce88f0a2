-- Every pairing of a quote that has a market with a curve and a yield, with the rates of both conventions.
SELECT q.*, 1 AS pos_size, 100 AS multiplier,
       (r_1m + (dte - 30) * (r_12m - r_1m) / 330) / 100 AS rf_rate,
       div_value AS div_rate,
       list_transform(
           [(r_1m + (r_12m - 30) * (dte - r_1m) / 330) / 100,
            CASE WHEN undly_price <> 0 AND 1 + div_value / undly_price > 0
                 THEN pow(1 + div_value / undly_price, dte / 365) - 1 END],
           lambda rate: if(isfinite(rate), rate, NULL)) AS legacy_rates
FROM ($typed_quotes) q
JOIN ($typed_rates) r ON r.rate_dt = q.trade_dt
JOIN ($typed_dividends) d ON d.symbol = q.symbol AND d.div_year = year(q.trade_dt)
WHERE mid <> 0 AND dte IS NOT NULL
