WITH around_strike AS (
    SELECT symbol, trade_dt, dte, moneyness_pct, spot * moneyness_pct / 100 AS node,
           max([strike, iv]) FILTER (strike <= spot * moneyness_pct / 100) AS a,
           min([strike, iv]) FILTER (strike >= spot * moneyness_pct / 100) AS b
    FROM (SELECT *, unnest(range(80, 121, 5))::INT AS moneyness_pct FROM ($smile_points)) GROUP BY ALL
), covered AS (
    SELECT *, a[2] + if(a = b, 0, (b[2] - a[2]) * (node - a[1]) / (b[1] - a[1])) AS vol,
           unnest([30, 60, 90, 180, 360]) AS tenor_days
    FROM around_strike WHERE a IS NOT NULL AND b IS NOT NULL
), around_term AS (
    SELECT symbol, trade_dt, tenor_days, moneyness_pct,
           max([dte, vol * vol * dte]) FILTER (dte <= tenor_days) AS c,
           min([dte, vol * vol * dte]) FILTER (dte >= tenor_days) AS d
    FROM covered GROUP BY ALL
)
SELECT * EXCLUDE (c, d),
       sqrt((c[2] + if(c = d, 0, (d[2] - c[2]) * (tenor_days - c[1]) / (d[1] - c[1]))) / tenor_days) AS iv
FROM around_term WHERE c IS NOT NULL AND d IS NOT NULL
