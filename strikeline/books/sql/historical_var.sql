WITH moves AS MATERIALIZED (
    SELECT symbol, trade_dt AS scenario, log_return FROM ($realized_vol) WHERE log_return IS NOT NULL
), solved AS (
    SELECT book_id, as_of, d.scenario, opt_type, strike, dte, rf_rate, div_rate, iv, pos_size, multiplier,
           fairvalue AS value_before, mark_spot * exp(coalesce(log_return, 0)) AS undly_price
    FROM ($valued_positions) lot
    JOIN (SELECT DISTINCT scenario FROM moves) d ON d.scenario BETWEEN as_of - 364 AND as_of
    LEFT JOIN moves ON moves.symbol = lot.symbol AND moves.scenario = d.scenario
    WHERE valid
), losses AS (
    SELECT book_id, as_of, scenario, sum((value_before - fairvalue) * pos_size * multiplier) AS loss
    FROM ($textbook_measures) GROUP BY ALL
), worst AS (
    SELECT *, count(*) OVER (PARTITION BY book_id, as_of) AS scenario_count FROM losses
    QUALIFY row_number() OVER (PARTITION BY book_id, as_of ORDER BY loss DESC) <= ceil(scenario_count / 20)
)
SELECT book_id, as_of, scenario_count, min(loss) AS var95, avg(loss) AS shortfall95 FROM worst GROUP BY ALL
