-- The well-formed messages.
SELECT *,
       CASE WHEN json_type(body, '$.commonData.logLevel') = 'VARCHAR'
            THEN body ->> '$.commonData.logLevel' END AS log_level,
       CASE WHEN json_type(body, '$.commonData.serverName') = 'VARCHAR'
            THEN body ->> '$.commonData.serverName' END AS server_name,
       CASE WHEN json_type(body, '$.data.status') = 'VARCHAR' THEN body ->> '$.data.status' END AS status,
       CASE WHEN action NOT IN ('LoginReq', 'LoginDbReq', 'PaymentCredentialsReq')
            THEN nullif((body -> '$.data')::VARCHAR, 'null') END AS data
FROM parsed_messages
WHERE well_formed
