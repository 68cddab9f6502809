WITH on_time AS (SELECT * FROM activity WHERE load_date <= {run_date}),
first_run AS (
    WITH activity AS (SELECT * FROM on_time)
    SELECT r AS whole, *, [*COLUMNS('_cat$')] AS bins FROM ({engagement_rollup}) r
),
second_run AS (SELECT r AS whole, *, [*COLUMNS('_cat$')] AS bins FROM ({engagement_rollup}) r)
SELECT
    userid, product_usage_duration, product,
    if(f.events_value IS NULL, 'added', 'changed') AS change_type,
    f.events_value AS old_events,
    s.events_value AS new_events,
    list_sum(list_transform(range(1, 16), lambda i: (f.bins[i] <> s.bins[i])::INT))::BIGINT AS changed_bins
FROM second_run s LEFT JOIN first_run f USING (userid, product_usage_duration, product)
WHERE s.whole IS DISTINCT FROM f.whole
