WITH terms AS (
    SELECT trade_dt, dte, count(*) AS quote_rows FROM ($typed_quotes) WHERE dte > 0 GROUP BY ALL
), published AS (
    SELECT rate_dt, unnest([1, 7, 30, 60, 90, 180, 360]) AS tenor,
           unnest([r_on, r_1w, r_1m, r_2m, r_3m, r_6m, r_12m]) AS rate
    FROM ($typed_rates)
), known AS (
    SELECT trade_dt, tenor, first(rate ORDER BY rate_dt DESC, rate DESC) AS rate
    FROM (SELECT DISTINCT trade_dt FROM terms) JOIN published ON rate_dt <= trade_dt AND rate IS NOT NULL
    GROUP BY ALL
), around AS (
    SELECT trade_dt, dte, quote_rows,
           max(tenor) FILTER (tenor <= dte) AS x0, arg_max(rate, tenor) FILTER (tenor <= dte) AS y0,
           min(tenor) FILTER (tenor > dte) AS x1, arg_min(rate, tenor) FILTER (tenor > dte) AS y1
    FROM terms LEFT JOIN known USING (trade_dt)
    GROUP BY ALL
)
SELECT trade_dt, dte, quote_rows, coalesce(y0 + (y1 - y0) * (dte - x0) / (x1 - x0), y0, y1) / 100 AS curve_rate
FROM around
