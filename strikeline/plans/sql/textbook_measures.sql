-- The rows of the relation "solved" with their value and risk measures.
SELECT * EXCLUDE (w, m, s, t, v, dq, dr, d1, d2, p, h, n),
       w * (s * dq * n[1] - strike * dr * n[2]) AS fairvalue,
       w * dq * n[1] * m AS delta,
       s * dq * p * sqrt(t) * m / 100 AS vega,
       (-s * dq * p * iv / (2 * sqrt(t)) - w * rf_rate * strike * dr * n[2] + w * div_rate * s * dq * n[1])
           * m / 365 AS theta,
       dq * p * m / (s * v) AS gamma,
       -w * dr * n[2] * m AS dual_delta,
       dq * (w * div_rate * n[1] - p * h / (2 * t)) * m AS charm,
       -dq * p * (2 * div_rate * t + 1 + d1 * h) * m / (2 * s * t * v) AS color,
       vega * d1 * d2 / iv AS vomma,
       (vega / s) * (1 - d1 / v) AS vanna,
       theta / 100 / nullif(fairvalue, 0) AS decay_rate,
       gamma * (d1 * d2 - 1) / iv AS zomma,
       sqrt(22 / (365 * t)) * vega AS wtvega,
       -(gamma / s) * (1 + d1 / v) AS speed
FROM ($model_terms)
