-- The section rollup of the including statement's `engagement` and `sections`.
SELECT * RENAME (
    c_contract_start_date AS contract_start_date, c_tenure_days AS tenure_days,
    c_tenure_months AS tenure_months, c_tenure_years AS tenure_years,
    news_review_articles AS news_review, sat_review_articles AS sat_review, the_game_articles AS the_game
)
FROM (
    SELECT e.*, coalesce(COLUMNS('.*_articles$'), 0) AS "\0"
    FROM engagement e LEFT JOIN sections USING (userid, product_usage_duration)
    WHERE e.product = 'All'
)
