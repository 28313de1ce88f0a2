WITH around AS (
    SELECT symbol, trade_dt, spot, term, count(*) AS expiry_count,
           max([dte, atm_iv, atm_iv * atm_iv * dte]) FILTER (dte <= term) AS a,
           min([dte, atm_iv, atm_iv * atm_iv * dte]) FILTER (dte > term) AS b
    FROM (SELECT *, unnest([30, 60, 90, 180, 360]) AS term FROM ($atm_term_structure)) GROUP BY ALL
), curves AS (
    SELECT symbol, trade_dt, spot, expiry_count,
           list(coalesce(sqrt((a[3] + (b[3] - a[3]) * (term - a[1]) / (b[1] - a[1])) / term), a[2], b[2])
                ORDER BY term) AS iv
    FROM around GROUP BY ALL
)
SELECT * EXCLUDE (iv), iv[1] AS iv30, iv[2] AS iv60, iv[3] AS iv90, iv[4] AS iv180, iv[5] AS iv360 FROM curves
