WITH b AS (SELECT DISTINCT * FROM beer_orders)
SELECT topic_partition, log_offset,
       CASE WHEN currency = 'DOLLARS' THEN 'domestic' ELSE 'international' END AS route, currency,
       CASE WHEN currency = 'EURO' THEN CAST(printf('%.2f', total_sale / 1.09) AS DOUBLE)
            WHEN currency = 'POUNDS' THEN CAST(printf('%.2f', total_sale / 1.2929) AS DOUBLE)
            ELSE total_sale END AS total_sale,
       number_cases, beer_type
FROM b WHERE currency IN ('DOLLARS', 'EURO', 'POUNDS')
