WITH straddles AS MATERIALIZED (
    SELECT symbol, trade_dt, exp_dt, strike, dte, spot, sum(mid) AS price FROM ($closing_rows)
    GROUP BY ALL HAVING count(*) = 2
), chosen AS (
    FROM straddles WHERE dte > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_dt ORDER BY abs(dte - 30), dte, abs(strike - spot), strike) = 1
), gains AS (
    SELECT c.symbol, c.trade_dt, s.price / c.price - 1 AS gain
    FROM chosen c ASOF LEFT JOIN straddles s
      ON s.symbol = c.symbol AND s.exp_dt = c.exp_dt AND s.strike = c.strike AND c.trade_dt < s.trade_dt
), ranked AS (
    SELECT trade_dt, gain, iv30 - realized_vol AS signal,
           5 * (row_number() OVER (PARTITION BY trade_dt ORDER BY round(signal, 6), symbol) - 1)
           // count(*) OVER (PARTITION BY trade_dt) + 1 AS quintile
    FROM gains JOIN ($constant_maturity_vol) USING (symbol, trade_dt) JOIN ($realized_vol) USING (symbol, trade_dt)
    WHERE realized_vol IS NOT NULL
)
SELECT trade_dt, quintile::INT AS quintile, count(*) AS symbol_count, avg(signal) AS mean_signal,
       count(gain) AS return_count, avg(gain) AS mean_return
FROM ranked GROUP BY ALL
