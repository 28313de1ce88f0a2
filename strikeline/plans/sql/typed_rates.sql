-- The rows of rate_curve with readable values typed and the others null.
SELECT CASE WHEN regexp_full_match(rate_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND rate_date NOT LIKE '%0000'
            THEN try_strptime(rate_date, '%d.%m.%Y')::DATE END AS rate_dt,
       r[1] AS r_on, r[2] AS r_1w, r[3] AS r_1m, r[4] AS r_2m, r[5] AS r_3m, r[6] AS r_6m, r[7] AS r_12m
FROM (SELECT rate_date, list_transform([r_on, r_1w, r_1m, r_2m, r_3m, r_6m, r_12m], $read_number) AS r FROM rate_curve)
