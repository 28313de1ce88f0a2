SELECT v.symbol, v.trade_dt, iv30, count(r.trade_dt) AS return_count,
       coalesce(max(r.trade_dt) - v.trade_dt, 0)::INT AS days_covered,
       sqrt(365 * sum(log_return * log_return) / days_covered) AS later_vol, iv30 - later_vol AS vol_premium
FROM ($constant_maturity_vol) v
LEFT JOIN ($realized_vol) r ON r.symbol = v.symbol AND r.trade_dt > v.trade_dt AND r.trade_dt <= v.trade_dt + 30
GROUP BY v.symbol, v.trade_dt, iv30
