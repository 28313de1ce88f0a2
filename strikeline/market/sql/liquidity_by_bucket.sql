SELECT symbol, date_trunc('month', trade_dt)::DATE AS trade_month,
       CASE WHEN dte < 30 THEN 'short' WHEN dte > 360 THEN 'long' ELSE 'middle' END AS term,
       CASE WHEN strike / undly_price < 0.95 THEN 'low' WHEN strike / undly_price > 1.05 THEN 'high' ELSE 'near' END
           AS moneyness,
       count(*) AS quote_count, quantile_cont((ask - bid) / mid, 0.5) AS median_spread,
       quantile_cont((ask - bid) / mid, 0.9) AS p90_spread, avg(if(bid = 0, 1, 0)) AS no_bid_share
FROM (SELECT DISTINCT ON (quote_id) * FROM ($usable_quotes))
WHERE 0 <= bid AND bid <= ask AND ask > 0 GROUP BY ALL
