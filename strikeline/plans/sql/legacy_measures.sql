-- The rows of the relation "solved" with their value and risk measures by the legacy formulas.
SELECT * EXCLUDE (w, m, s, t, v, dq, dr, d1, d2, p, h, n),
       w * (s * dq * n[1] - strike * dr * n[2]) AS fairvalue,
       w * n[1] * m AS delta,
       s * p * sqrt(t) * m / 100 AS vega,
       (-s * p * iv / (2 * sqrt(t)) - w * (rf_rate - div_rate) * strike * exp(-(rf_rate - div_rate) * t) * n[2])
           * m / 365 AS theta,
       p * m / (s * v) AS gamma,
       -w * dr * n[2] * m AS dual_delta,
       dq * (div_rate * n[3] - p * h / (2 * t)) * m AS charm,
       -dq * p * (2 * div_rate * t + 1 + d1 * h) * m / (s * s * v) AS color,
       vega * n[3] * n[4] / iv AS vomma,
       (vega / s) * (1 - d1 / v) AS vanna,
       theta / 100 / nullif(fairvalue, 0) AS decay_rate,
       gamma * (d1 * d2 - 1) / iv AS zomma,
       sqrt(22 / (365 * t)) * vega AS wtvega,
       -(gamma / s) * (1 + d1 / v) AS speed
FROM ($model_terms)
