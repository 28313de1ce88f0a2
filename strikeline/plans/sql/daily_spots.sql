SELECT DISTINCT symbol, trade_dt, spot FROM ($closing_rows)
