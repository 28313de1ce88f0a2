-- Each side runs the implied_vol statement with its own version of the quotes under the name option_quotes.
WITH original AS MATERIALIZED (SELECT DISTINCT ON (quote_id) * FROM option_quotes), corrected AS MATERIALIZED (
    SELECT *, NULL::VARCHAR AS bid, NULL::VARCHAR AS ask, NULL::VARCHAR AS remark FROM ($merge_quote_corrections)
), earlier AS MATERIALIZED (
    WITH option_quotes AS (FROM original) SELECT * EXCLUDE (dte) FROM ($implied_vol)
), later AS MATERIALIZED (
    WITH option_quotes AS (FROM corrected) SELECT * EXCLUDE (dte) FROM ($implied_vol)
)
SELECT 'removed' AS change, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT 'added', * FROM (FROM later EXCEPT FROM earlier)
