WITH prepared AS ($prepare_quotes_as_written), solved AS ($solved_rows)
SELECT * FROM ($legacy_measures)
