WITH prepared AS (SELECT * EXCLUDE (dealer, remark, pos_size, multiplier) FROM ($prepare_quotes))
SELECT * FROM ($solved_rows)
