WITH days AS MATERIALIZED (
    SELECT *, lag(as_of) OVER (PARTITION BY book_id ORDER BY as_of) AS prev_as_of
    FROM (SELECT DISTINCT book_id, as_of FROM option_positions) QUALIFY prev_as_of IS NOT NULL
), holdings AS MATERIALIZED (
    SELECT book_id, as_of AS held_on, exp_dt, [symbol, opt_type, strike::VARCHAR] AS contract,
           sum(pos_size::DOUBLE * multiplier) AS n, sum(fairvalue * pos_size * multiplier) AS v, avg(fairvalue) AS p
    FROM ($valued_positions) WHERE valid GROUP BY ALL
), sides AS MATERIALIZED (
    FROM days JOIN holdings USING (book_id) WHERE held_on IN (as_of, prev_as_of)
), pairs AS (
    SELECT book_id, as_of, exp_dt, a.v AS earlier, b.v AS later, (b.n - a.n) * b.p AS resized
    FROM (FROM sides WHERE held_on < as_of) a
    FULL JOIN (FROM sides WHERE held_on = as_of) b USING (book_id, as_of, exp_dt, contract)
)
SELECT book_id, as_of, prev_as_of, coalesce(sum(earlier), 0) AS start_value,
       coalesce(sum(later) FILTER (earlier IS NULL), 0) AS new_value, coalesce(sum(resized), 0) AS resized_value,
       coalesce(sum(-earlier) FILTER (later IS NULL AND exp_dt > as_of), 0) AS closed_value,
       coalesce(sum(-earlier) FILTER (later IS NULL AND exp_dt <= as_of), 0) AS expired_value,
       coalesce(sum(later - earlier - resized), 0) AS market_pnl, coalesce(sum(later), 0) AS end_value
FROM days LEFT JOIN pairs USING (book_id, as_of) GROUP BY book_id, as_of, prev_as_of
