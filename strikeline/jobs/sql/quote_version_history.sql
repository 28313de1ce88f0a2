WITH versions AS (
    SELECT quote_id, 'original' AS version_kind, sent_at, symbol, trade_dt, exp_dt, opt_type, undly_price, strike, mid
    FROM option_quotes
    UNION BY NAME
    SELECT * EXCLUDE change_kind, 'corrected' AS version_kind FROM quote_corrections WHERE change_kind = 'U'
    UNION BY NAME
    SELECT quote_id, correction_id, sent_at, 'withdrawn' AS version_kind FROM quote_corrections WHERE change_kind = 'D'
)
SELECT quote_id, (row_number() OVER w)::INT AS version_no, version_kind, correction_id,
       symbol, trade_dt, exp_dt, opt_type, undly_price, strike, mid, max(sent_at) OVER w AS valid_from,
       CASE WHEN lead(sent_at) OVER w IS NOT NULL THEN greatest(valid_from, lead(sent_at) OVER w) END AS valid_to
FROM versions WINDOW w AS (PARTITION BY quote_id ORDER BY version_kind <> 'original', sent_at, correction_id)
