WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, address FROM records WHERE action = 'PaymentCredentialsReq' AND address <> ''
), reachable(user_id, address) AS (
    SELECT * FROM uses
    UNION
    SELECT r.user_id, b.address FROM reachable r JOIN uses a USING (address) JOIN uses b ON b.user_id = a.user_id
)
SELECT r.user_id, min(u.user_id) AS ring_id, count(DISTINCT u.user_id) AS n_users,
       count(DISTINCT address) AS n_addresses
FROM reachable r JOIN uses u USING (address)
GROUP BY r.user_id
HAVING n_users > 1
