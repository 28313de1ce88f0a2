WITH vols AS MATERIALIZED ($constant_maturity_vol)
SELECT v.symbol, v.trade_dt, v.iv30, count(*) AS day_count, min(w.iv30) AS iv_low, max(w.iv30) AS iv_high,
       (v.iv30 - iv_low) / nullif(iv_high - iv_low, 0) AS iv_rank,
       count(*) FILTER (w.iv30 < v.iv30) / nullif(count(*) - 1, 0) AS iv_percentile
FROM vols v JOIN vols w ON w.symbol = v.symbol AND w.trade_dt BETWEEN v.trade_dt - 364 AND v.trade_dt
GROUP BY v.symbol, v.trade_dt, v.iv30
