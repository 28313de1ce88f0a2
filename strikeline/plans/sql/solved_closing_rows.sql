-- The solved closing quotes with all their measures and market columns.
SELECT a.*, bid, ask, volume, open_int, spot, if(a.opt_type = 'C', a.strike >= spot, a.strike < spot) AS otm
FROM ($option_analytics) a JOIN ($closing_rows) c USING (quote_id)
WHERE iv_status = 'ok'
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY rf_rate DESC, div_rate DESC) = 1
