SELECT CASE grouping(book_id, symbol) WHEN 0 THEN 'symbol' WHEN 1 THEN 'book' ELSE 'firm' END AS grain,
       as_of, book_id, symbol, count(*) AS position_count, count(*) FILTER (NOT valid) AS invalid_count,
       sum(if(valid, fairvalue * pos_size * multiplier, 0)) AS market_value,
       sum(if(valid, delta * mark_spot, 0)) AS cash_delta,
       sum(if(valid, gamma * mark_spot * mark_spot / 100, 0)) AS cash_gamma,
       sum(if(valid, vega, 0)) AS vega, sum(if(valid, wtvega, 0)) AS wtvega, sum(if(valid, theta, 0)) AS theta
FROM ($valued_positions) GROUP BY as_of, ROLLUP (book_id, symbol)
