-- The points of every smile, with forward moneyness k and total variance.
SELECT *, ln(strike / spot) - (rf_rate - div_rate) * (dte / 365) AS k, iv * iv * (dte / 365) AS total_var
FROM ($solved_closing_rows) WHERE otm
