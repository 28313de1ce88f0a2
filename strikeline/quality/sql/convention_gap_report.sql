WITH pairings AS MATERIALIZED (SELECT *, row_number() OVER () AS pairing FROM ($deep_quotes)), priced AS (
    SELECT 1 AS convention, * FROM (
        WITH prepared AS (SELECT * FROM pairings), solved AS ($solved_rows) SELECT * FROM ($textbook_measures))
    UNION ALL
    SELECT 2, * FROM (
        WITH prepared AS (SELECT * REPLACE (legacy_rates[1] AS rf_rate, legacy_rates[2] AS div_rate) FROM pairings),
             solved AS ($solved_rows)
        SELECT * FROM ($legacy_measures))
), compared AS (
    SELECT trade_dt, pairing, measure,
           max(amount) FILTER (convention = 1) AS textbook, max(amount) FILTER (convention = 2) AS legacy
    FROM priced UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        rf_rate, div_rate, iv, delta, vega, theta, gamma, dual_delta, charm, color, vomma, vanna, decay_rate,
        zomma, wtvega, speed))
    GROUP BY ALL
)
SELECT trade_dt, measure, count(textbook - legacy) AS both_rows,
       count(coalesce(textbook, legacy)) - count(textbook - legacy) AS one_side_rows,
       avg(abs(textbook - legacy)) AS mean_abs_gap, max(abs(textbook - legacy)) AS max_abs_gap,
       avg(abs(textbook)) FILTER (legacy IS NOT NULL) AS mean_abs_textbook
FROM compared GROUP BY ALL
