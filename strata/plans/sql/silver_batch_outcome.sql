SELECT b.batch_date, b.batch_date IN (SELECT batch_date FROM failed_batches) AS failed
FROM (SELECT DISTINCT batch_date FROM order_drops) b
