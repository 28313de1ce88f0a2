-- The rows of dividend_yields with readable values typed and the others null.
SELECT symbol,
       CASE WHEN regexp_full_match(div_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') AND div_date NOT LIKE '%0000'
            THEN try_strptime(div_date, '%b %d, %Y')::DATE END AS div_dt,
       year(div_dt)::INT AS div_year,
       list_transform([div_value], $read_number)[1] AS div_value
FROM dividend_yields
