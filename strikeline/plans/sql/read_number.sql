-- Text to a finite number, or null.
lambda cell: CASE
    WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         AND isfinite(try_cast(trim(cell) AS DOUBLE))
    THEN try_cast(trim(cell) AS DOUBLE)
END
