WITH prepared AS (SELECT * EXCLUDE (dealer, remark) FROM ($prepare_quotes)), solved AS ($solved_rows)
SELECT * FROM ($textbook_measures)
