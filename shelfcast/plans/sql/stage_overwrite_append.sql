-- uses: weekly_demand, feed_demand
SELECT * FROM weekly_demand
UNION ALL
SELECT * FROM feed_demand
