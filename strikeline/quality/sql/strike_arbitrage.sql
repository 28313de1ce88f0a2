WITH legs AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY symbol, trade_dt, exp_dt, opt_type) AS chain_no,
           row_number() OVER (PARTITION BY symbol, trade_dt, exp_dt, opt_type ORDER BY strike) AS place
    FROM ($closing_rows) WHERE 0 <= bid AND bid <= ask AND ask > 0
), trades AS (
    SELECT a.symbol, a.trade_dt, a.exp_dt, a.opt_type, 'vertical' AS kind,
           a.strike AS low_strike, NULL::DOUBLE AS middle_strike, b.strike AS high_strike,
           if(a.opt_type = 'C', b.bid - a.ask, a.bid - b.ask) AS credit
    FROM legs a JOIN legs b ON b.chain_no = a.chain_no AND b.place = a.place + 1
    UNION ALL
    SELECT a.symbol, a.trade_dt, a.exp_dt, a.opt_type, 'butterfly', a.strike, b.strike, c.strike,
           b.bid - ((c.strike - b.strike) * a.ask + (b.strike - a.strike) * c.ask) / (c.strike - a.strike)
    FROM legs a JOIN legs b ON b.chain_no = a.chain_no AND b.place = a.place + 1
                JOIN legs c ON c.chain_no = a.chain_no AND c.place = a.place + 2
)
SELECT * FROM trades WHERE credit > 0.000001
