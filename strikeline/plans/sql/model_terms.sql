-- The rows of the relation "solved" with the terms that the model's formulas share.
SELECT *, list_transform([w * d1, w * d2, d1, d2], $normal_probability) AS n
FROM (
    SELECT *, if(opt_type = 'C', 1, -1) AS w, pos_size::DOUBLE * multiplier AS m,
           if(iv IS NULL, NULL, undly_price) AS s, if(iv IS NULL, NULL, dte / 365) AS t, iv * sqrt(t) AS v,
           exp(-div_rate * t) AS dq, exp(-rf_rate * t) AS dr,
           ln(s * dq / (strike * dr)) / v + v / 2 AS d1, d1 - v AS d2,
           exp(-d1 * d1 / 2) / sqrt(2 * pi()) AS p, 2 * (rf_rate - div_rate) * t / v - d2 AS h
    FROM solved
)
