-- The rows of the relation "prepared" with iv and iv_status, by bisection.
WITH RECURSIVE bounded AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
           if(opt_type = 'C', 1, -1) AS w,
           undly_price * exp(-div_rate * (dte / 365)) AS a,
           strike * exp(-rf_rate * (dte / 365)) AS b,
           CASE WHEN NOT coalesce(isfinite(a) AND isfinite(b) AND undly_price > 0 AND strike > 0 AND dte > 0, false)
                     THEN 'invalid_input'
                WHEN mid <= greatest(w * (a - b), 0) THEN 'below_bound'
                WHEN mid >= if(w = 1, a, b) THEN 'above_bound'
           END AS obstacle
    FROM prepared
), halving AS (
    SELECT row_no, w, a, b, mid, dte, 0 AS step, 0.0001::DOUBLE AS low, 5::DOUBLE AS high
    FROM bounded WHERE obstacle IS NULL
    UNION ALL
    SELECT row_no, w, a, b, mid, dte, step + 1, if(too_low, trial, low), if(too_low, high, trial)
    FROM (
        SELECT *, w * (a * n[1] - b * n[2]) < mid AS too_low
        FROM (
            SELECT *, list_transform([w * (ln(a / b) / v + v / 2), w * (ln(a / b) / v - v / 2)],
                                     $normal_probability) AS n
            FROM (SELECT *, (low + high) / 2 AS trial, trial * sqrt(dte / 365) AS v FROM halving WHERE step < 52)
        )
    )
), roots AS (
    SELECT row_no, (low + high) / 2 AS iv FROM halving WHERE step = 52 AND low > 0.0001::DOUBLE AND high < 5
)
SELECT * EXCLUDE (row_no, w, a, b, obstacle), coalesce(obstacle, if(iv IS NULL, 'out_of_bracket', 'ok')) AS iv_status
FROM bounded LEFT JOIN roots USING (row_no)
