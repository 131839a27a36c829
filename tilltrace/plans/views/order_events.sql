-- The successful requests on an order; `event` is the order action, or Payment.
SELECT *, CASE flow WHEN 'payment' THEN 'Payment' ELSE order_action END AS event
FROM requests
WHERE flow IN ('order', 'payment') AND status = 'Valid' AND order_id IS NOT NULL
