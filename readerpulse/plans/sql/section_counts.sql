SELECT userid, period_current, period_active, roll_cont_weeks, final_section, count(DISTINCT content_id) AS art_cnt
FROM ({placed_hits})
GROUP BY ALL
