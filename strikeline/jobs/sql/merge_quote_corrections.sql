WITH quotes AS MATERIALIZED (SELECT DISTINCT ON (quote_id) * FROM option_quotes), latest AS MATERIALIZED (
    SELECT * FROM quote_corrections WHERE change_kind IN ('U', 'D')
    QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY sent_at DESC, correction_id DESC) = 1
)
SELECT quote_id, symbol, trade_dt, exp_dt, opt_type, undly_price, strike, mid, dealer,
       'original' AS origin, NULL::BIGINT AS correction_id
FROM quotes ANTI JOIN latest USING (quote_id)
UNION ALL
SELECT c.quote_id, c.symbol, c.trade_dt, c.exp_dt, c.opt_type, c.undly_price, c.strike, c.mid, q.dealer,
       if(q.quote_id IS NULL, 'inserted', 'replaced'), correction_id
FROM latest c LEFT JOIN quotes q ON q.quote_id = c.quote_id
WHERE change_kind = 'U'
