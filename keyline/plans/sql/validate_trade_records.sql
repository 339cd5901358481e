WITH t AS (SELECT DISTINCT * FROM trades),
r AS (SELECT topic_partition, log_offset,
             list_filter([
               CASE WHEN symbol IS NULL THEN 'null_symbol' END,
               CASE WHEN symbol IS NOT NULL AND NOT regexp_full_match(symbol, '[A-Z]{4}') THEN 'symbol_format' END,
               CASE WHEN share_price IS NULL THEN 'null_price' END,
               CASE WHEN shares < 1 THEN 'bad_shares' END,
               CASE WHEN transaction_timestamp IS NULL THEN 'null_time' END], lambda x: x IS NOT NULL) AS reasons
      FROM t)
SELECT topic_partition, log_offset, len(reasons) = 0 AS valid, reasons FROM r
