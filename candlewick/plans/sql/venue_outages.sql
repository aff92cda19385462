-- Neighbouring frames of a venue that are more than 40 seconds apart.
WITH seen AS (
  SELECT lower(trim(venue)) AS venue, received_at AS resumed_at,
         lag(received_at) OVER (PARTITION BY lower(trim(venue)) ORDER BY received_at) AS last_seen
  FROM venue_frames WHERE venue IS NOT NULL
)
SELECT venue, last_seen, resumed_at, (epoch_us(resumed_at) - epoch_us(last_seen)) / 1e6 AS silent_seconds,
       greatest(epoch_us(resumed_at) // 60000000 - epoch_us(last_seen) // 60000000 - 1, 0) AS dead_minutes
FROM seen WHERE epoch_us(resumed_at) - epoch_us(last_seen) > 40000000
