SELECT CASE grouping(symbol, exp_dt) WHEN 0 THEN 'expiry' WHEN 1 THEN 'symbol' ELSE 'market' END AS grain,
       trade_dt, symbol, exp_dt, count(*) AS contract_count,
       sum(if(opt_type = 'C' AND volume > 0, volume, 0))::BIGINT AS call_volume,
       sum(if(opt_type = 'P' AND volume > 0, volume, 0))::BIGINT AS put_volume,
       sum(if(open_int > 0, open_int, 0))::BIGINT AS total_open_int,
       sum(if(volume > 0, 100e0 * volume * mid, 0)) AS premium,
       put_volume / nullif(call_volume, 0) AS put_call_ratio
FROM ($closing_rows) GROUP BY trade_dt, ROLLUP (symbol, exp_dt)
