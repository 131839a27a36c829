-- The well-formed messages with their flow, step and arguments.
SELECT seq, ts, action, log_level, m.server_name, user_id, request_id, flow, step,
       CASE WHEN action LIKE '%Rep' THEN status END AS status,
       CASE WHEN action IN ('CatalogProductReq', 'CardActionReq')
            THEN try_cast(regexp_extract(coalesce(body -> '$.data.productId.productId',
                body -> '$.data.productId'), '^-?\d+$') AS BIGINT) END AS product_id,
       CASE WHEN action = 'CardActionReq' AND json_type(body, '$.data.action') = 'VARCHAR'
            THEN body ->> '$.data.action' END AS cart_action,
       CASE WHEN action IN ('OrderActionReq', 'PaymentReq')
            THEN try_cast(regexp_extract(json_extract(body, '$.data.orderId'), '^-?\d+$') AS BIGINT)
            END AS order_id,
       CASE WHEN action = 'OrderActionReq' AND json_type(body, '$.data.actionType') = 'VARCHAR'
            THEN body ->> '$.data.actionType' END AS order_action,
       CASE WHEN action = 'PaymentReq' AND json_type(body, '$.data.provider') = 'VARCHAR'
            THEN body ->> '$.data.provider' END AS provider,
       CASE WHEN action = 'PaymentReq'
            THEN try_cast(regexp_extract(json_extract(body, '$.data.amount'), '^-?\d+$') AS BIGINT)
            END AS amount
FROM messages m LEFT JOIN flow_steps USING (action)
