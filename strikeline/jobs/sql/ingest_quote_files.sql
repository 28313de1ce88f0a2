WITH files AS (
    SELECT file_id,
           list_filter(regexp_split_to_array(ltrim(csv_text, chr(65279)), '\r?\n'), lambda line: line <> '') AS lines
    FROM quote_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY sent_at DESC, file_id DESC) = 1
), split AS (
    SELECT file_id, list_transform(lines, lambda line: list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), ''))) AS records
    FROM files
), headed AS MATERIALIZED (
    SELECT *, coalesce(list_bool_and(list_transform(wanted,
                  lambda name: len(list_filter(header, lambda other: other = name)) = 1)), false) AS readable
    FROM (SELECT *, list_transform(records[1], lambda name: upper(trim(name))) AS header,
                 ['SYMBOL', 'TRADE_DT', 'EXP_DT', 'TYPE', 'UNDLY_PRICE', 'STRIKE', 'MID'] AS wanted
          FROM split)
), checked AS (
    SELECT file_id, if(len(record) = len(header), 'ok', 'malformed') AS status,
           if(status = 'ok', list_transform(wanted, lambda name: record[list_position(header, name)]), NULL) AS cells
    FROM (SELECT file_id, header, wanted, unnest(records[2:]) AS record FROM headed WHERE readable)
    UNION ALL
    SELECT file_id, 'bad_header', NULL FROM headed WHERE NOT readable
)
SELECT file_id, status, cells[1] AS symbol, dates[1] AS trade_dt, dates[2] AS exp_dt, cells[4] AS opt_type,
       prices[1] AS undly_price, prices[2] AS strike, prices[3] AS mid
FROM (SELECT *, list_transform(cells[2:3], $read_compact_date) AS dates,
                list_transform(cells[5:7], $read_number) AS prices
      FROM checked)
