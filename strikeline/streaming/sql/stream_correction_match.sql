SELECT DISTINCT correction_id, quote_id, change_kind, q.symbol, q.mid AS old_mid,
       if(change_kind = 'U', list_transform([c.mid], $read_number)[1], NULL) AS new_mid,
       (epoch_us(c.sent_at) - epoch_us(q.sent_at)) // 1000000 AS delay_seconds
FROM quote_corrections c JOIN ($typed_quotes) q USING (quote_id)
WHERE change_kind IN ('U', 'D') AND epoch_us(c.sent_at) - epoch_us(q.sent_at) BETWEEN 0 AND 48 * 3600e6
