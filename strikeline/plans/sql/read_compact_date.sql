-- Eight digits to a date, or null.
lambda cell: CASE
    WHEN regexp_full_match(cell, '[0-9]{8}') AND NOT starts_with(cell, '0000')
    THEN try_strptime(cell, '%Y%m%d')::DATE
END
