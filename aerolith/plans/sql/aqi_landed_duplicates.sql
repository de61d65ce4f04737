-- Topic positions landed more than once, with copy count and whether the copies agree.
SELECT
    topic,
    "partition",
    "offset",
    count(*) AS copies,
    count(DISTINCT (sha256(value), broker_ts)) = 1 AS identical
FROM aqi_messages
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
