WITH lots AS (
    SELECT lot.*,
           CASE WHEN spot IS NOT NULL AND isfinite(strike) AND strike > 0
                     AND pos_size IS NOT NULL AND multiplier IS NOT NULL
                THEN greatest(if(opt_type = 'C', spot - strike, strike - spot), 0) END AS payoff
    FROM option_positions lot LEFT JOIN ($daily_spots) s ON s.symbol = lot.symbol AND trade_dt = as_of
    WHERE exp_dt = as_of
)
SELECT book_id, as_of, count(*) AS expiring_count, count(*) - count(payoff) AS unsettled_count,
       count(*) FILTER (payoff > 0) AS exercised_count, coalesce(sum(payoff * pos_size * multiplier), 0) AS cash_amount
FROM lots GROUP BY ALL
