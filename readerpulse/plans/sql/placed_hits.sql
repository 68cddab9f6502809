-- The hits of a run, once for each section that they belong to.
SELECT h.*, coalesce(forced_section, section, 'Other') AS final_section
FROM ({audience_hits}) h
LEFT JOIN ({content_sections}) ON content_key = if(forced_section IS NULL, content_id, NULL)
