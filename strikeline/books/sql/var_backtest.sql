WITH moves AS MATERIALIZED (
    SELECT symbol, prev_dt, trade_dt AS next_dt, log_return FROM ($realized_vol)
), solved AS (
    SELECT book_id, as_of, next_dt, opt_type, strike, dte, rf_rate, div_rate, iv, pos_size, multiplier,
           fairvalue AS value_before, mark_spot * exp(coalesce(log_return, 0)) AS undly_price
    FROM ($valued_positions) lot
    LEFT JOIN moves ON moves.symbol = lot.symbol AND prev_dt <= as_of AND as_of < next_dt
    WHERE valid
), outcomes AS (
    SELECT book_id, as_of, max(next_dt) AS next_dt, count(next_dt) AS priced_count,
           count(*) - count(next_dt) AS unpriced_count,
           sum((value_before - fairvalue) * pos_size * multiplier) FILTER (next_dt IS NOT NULL) AS next_loss
    FROM ($textbook_measures) GROUP BY book_id, as_of
)
SELECT outcomes.*, var95, next_loss > var95 + 0.01 AS breach,
       avg(breach::INT) OVER (PARTITION BY book_id ORDER BY as_of) AS breach_rate
FROM outcomes JOIN ($historical_var) USING (book_id, as_of)
