WITH rides AS (
    SELECT town, minutes, min(minutes) OVER () AS lo, max(minutes) OVER () AS hi
    FROM timed_deliveries LEFT JOIN restaurant_towns USING (restaurantId)
    WHERE minutes IS NOT NULL
), compared AS (
    SELECT *, if(hi = lo, 0, least(49, floor((minutes - lo) * 50 / (hi - lo)))) AS own_bin,
           unnest(range(if(hi = lo, 1, 50)))::INTEGER AS bin
    FROM rides
)
SELECT town, bin, lo, hi, count(*) FILTER (own_bin = bin) AS delivery_count,
       count(*) FILTER (own_bin <= bin) / count(*) AS cumulative_share
FROM compared
GROUP BY town, bin, lo, hi
