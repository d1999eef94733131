SELECT district, count(*) AS addresses
FROM (SELECT DISTINCT address_id, district FROM (
        SELECT address_id, district FROM renters
        UNION ALL SELECT address_id, district FROM stores
        UNION ALL SELECT address_id, district FROM staff))
GROUP BY district
ORDER BY addresses DESC, district ASC NULLS LAST
LIMIT 10
