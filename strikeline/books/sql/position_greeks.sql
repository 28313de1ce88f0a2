SELECT position_id, book_id, as_of, symbol, dte, vol, valid, fairvalue, delta, vega, theta, gamma, dual_delta,
       charm, color, vomma, vanna, zomma, wtvega, speed
FROM ($valued_positions)
