WITH RECURSIVE logins AS (
    SELECT DISTINCT user_pseudo_id, user_id FROM event_export WHERE user_pseudo_id IS NOT NULL
), connected AS (
    SELECT user_pseudo_id, user_pseudo_id AS other FROM logins
    UNION
    SELECT c.user_pseudo_id, b.user_pseudo_id
    FROM connected c JOIN logins a ON a.user_pseudo_id = c.other JOIN logins b USING (user_id)
)
SELECT
    c.user_pseudo_id,
    min(other) AS group_id,
    count(DISTINCT other) AS group_visitors,
    count(DISTINCT user_id) AS group_accounts
FROM connected c JOIN logins ON logins.user_pseudo_id = c.other
GROUP BY ALL
