-- The campaign id (first delimited run of 8+ digits) of each distinct journey name.
SELECT journey_name, NULLIF(regexp_extract(journey_name, '[-_](\d{8,})[-_]', 1), '') AS campaign_id
FROM (SELECT DISTINCT journey_name FROM touches)
