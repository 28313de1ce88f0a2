SELECT *, sum(gamma_exposure) OVER (PARTITION BY symbol, trade_dt ORDER BY strike) AS running_gamma
FROM (
    SELECT symbol, trade_dt, strike, sum(greatest(held, 0))::BIGINT AS call_open_int,
           sum(greatest(-held, 0))::BIGINT AS put_open_int, sum(open_int * delta) AS delta_exposure,
           sum(held * gamma * spot * spot / 100) AS gamma_exposure, sum(held * vanna) AS vanna_exposure,
           sum(held * charm) AS charm_exposure
    FROM (SELECT *, if(opt_type = 'C', open_int, -open_int) AS held FROM ($solved_closing_rows) WHERE open_int > 0)
    GROUP BY ALL
)
