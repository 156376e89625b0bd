-- Polls of one area landed more than once, with how many distinct contents they carried.
SELECT AREA_CD, CreateAt, count(*) AS landings,
       count(DISTINCT {'body': body, 'fetch_error': fetch_error}) AS distinct_bodies,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM responses
GROUP BY AREA_CD, CreateAt
HAVING count(*) > 1
