WITH RECURSIVE seen AS (
    SELECT DISTINCT customer_id AS userid, nullif(session_id, '') AS session_id FROM activity WHERE customer_id <> ''
),
links AS (SELECT DISTINCT a.userid AS a, b.userid AS b FROM seen a JOIN seen b USING (session_id)),
reachable AS (
    SELECT userid, userid AS member FROM seen
    UNION
    SELECT userid, b FROM reachable JOIN links ON member = a
),
paying AS (
    SELECT userid AS member, true AS pays FROM ({outcome_status}) WHERE product_usage_duration = 'Recent 1 week usage'
)
SELECT userid, min(member) AS group_id, count(*) AS group_size, count(pays) AS group_subscribers
FROM reachable LEFT JOIN paying USING (member)
GROUP BY userid
