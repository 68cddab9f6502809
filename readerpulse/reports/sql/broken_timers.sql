SELECT userid, period_active, lower(product) AS product_name, count(*) AS hits,
       max(time_spent_secs) AS longest_secs, min(hit_id) AS first_hit_id
FROM ({audience_hits})
WHERE time_spent_secs >= 86400 AND isfinite(time_spent_secs)
GROUP BY userid, period_active, lower(product)
