WITH p AS (SELECT DISTINCT * FROM purchases WHERE credit_card_number IS NOT NULL),
flagged AS (
  SELECT *, purchase_date - lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date) <= INTERVAL 20 MINUTE AS same FROM p),
numbered AS (
  SELECT customer_id, item_purchased AS item,
         count(*) FILTER (same IS NOT TRUE) OVER (PARTITION BY customer_id ORDER BY purchase_date ROWS UNBOUNDED PRECEDING) AS trip
  FROM flagged),
held AS (SELECT DISTINCT * FROM numbered),
single AS (SELECT item, count(*) AS trips FROM held GROUP BY ALL),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS trips_both
          FROM held a JOIN held b USING (customer_id, trip) WHERE a.item < b.item GROUP BY ALL)
SELECT item_a, item_b, trips_both, a.trips AS trips_a, b.trips AS trips_b,
       trips_both * CAST((SELECT count(DISTINCT (customer_id, trip)) FROM numbered) AS DOUBLE) / (a.trips * b.trips) AS lift
FROM pairs JOIN single a ON a.item = item_a JOIN single b ON b.item = item_b
