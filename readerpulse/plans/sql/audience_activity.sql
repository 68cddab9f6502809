SELECT hit_id, userid, activity_date, product, device, device_type, period_active, roll_cont_weeks, is_weekend
FROM ({audience_hits})
