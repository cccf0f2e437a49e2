-- uses: geometry_messages
SELECT * EXCLUDE (path)
FROM (SELECT *, unnest(path) AS src, unnest(path[2:]) AS dst FROM geometry_messages)
WHERE src.latitude + src.longitude + dst.latitude + dst.longitude IS NOT NULL AND src <> dst
