WITH reading AS (
    SELECT DISTINCT userid, product_usage_duration, final_section, true AS has_read
    FROM ({section_counts}) JOIN ({usage_windows}) ON roll_cont_weeks BETWEEN 14 AND reach
    WHERE art_cnt > 0
)
SELECT
    product_usage_duration, final_section,
    count(has_read) AS readers,
    count(has_read) FILTER (outcome_churn = 1) AS churners,
    avg(outcome_churn) FILTER (has_read) AS churn_rate,
    avg(outcome_churn) FILTER (has_read IS NULL) AS other_churn_rate,
    avg(outcome_churn) FILTER (has_read) / nullif(avg(outcome_churn), 0) AS lift
FROM ({outcome_status})
JOIN (SELECT DISTINCT product_usage_duration, final_section FROM reading) USING (product_usage_duration)
LEFT JOIN reading USING (userid, product_usage_duration, final_section)
GROUP BY ALL
HAVING readers > 0
