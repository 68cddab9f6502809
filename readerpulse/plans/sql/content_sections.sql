SELECT DISTINCT content_key, section
FROM ({section_matches})
WHERE source = 'reference' OR dt BETWEEN {run_date} - 150 AND {run_date} - 8
