SELECT book_id, as_of,
       sum(vega * CASE WHEN dte <= 7 THEN 1 WHEN dte < 30 THEN (30 - dte) / 23 ELSE 0 END) AS vega_7,
       sum(vega * CASE WHEN dte NOT BETWEEN 7 AND 90 THEN 0 WHEN dte < 30 THEN (dte - 7) / 23
                       ELSE (90 - dte) / 60 END) AS vega_30,
       sum(vega * CASE WHEN dte NOT BETWEEN 30 AND 180 THEN 0 WHEN dte < 90 THEN (dte - 30) / 60
                       ELSE (180 - dte) / 90 END) AS vega_90,
       sum(vega * CASE WHEN dte NOT BETWEEN 90 AND 360 THEN 0 WHEN dte < 180 THEN (dte - 90) / 90
                       ELSE (360 - dte) / 180 END) AS vega_180,
       sum(vega * CASE WHEN dte >= 360 THEN 1 WHEN dte > 180 THEN (dte - 180) / 180 ELSE 0 END) AS vega_360,
       sum(vega) AS total_vega, sum(sqrt(22 / dte) * vega) AS total_wtvega
FROM ($valued_positions) WHERE valid GROUP BY ALL
