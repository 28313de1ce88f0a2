WITH held AS MATERIALIZED (SELECT * FROM ($closing_rows) WHERE open_int > 0), payouts AS (
    SELECT symbol, trade_dt, exp_dt, sum(open_int)::BIGINT AS total_open_int, x AS max_pain_strike,
           sum(100e0 * open_int * greatest(if(opt_type = 'C', x - strike, strike - x), 0)) AS payout, spot
    FROM held JOIN (SELECT DISTINCT symbol, trade_dt, exp_dt, strike AS x FROM held) USING (symbol, trade_dt, exp_dt)
    GROUP BY ALL
), lowest AS (
    SELECT * FROM payouts QUALIFY payout <= min(payout) OVER (PARTITION BY symbol, trade_dt, exp_dt) + 0.001
)
SELECT * FROM lowest QUALIFY row_number() OVER (PARTITION BY symbol, trade_dt, exp_dt ORDER BY max_pain_strike) = 1
