-- needs: delivered_events
WITH exposures AS (
    SELECT
        user_pseudo_id, event_timestamp,
        [p.value.string_value FOR p IN event_params IF p.key = 'experiment'][1] AS variant
    FROM delivered_events
    WHERE user_pseudo_id IS NOT NULL AND variant IS NOT NULL
), assigned AS (
    SELECT DISTINCT ON (user_pseudo_id)
        variant,
        count(DISTINCT variant) OVER (PARTITION BY user_pseudo_id) > 1 AS crossed_over,
        EXISTS (
            FROM delivered_events later
            WHERE later.user_pseudo_id = e.user_pseudo_id AND later.event_name = 'purchase'
                AND later.event_timestamp >= e.event_timestamp
        ) AS bought
    FROM exposures e
    ORDER BY event_timestamp, variant
), counts AS (
    SELECT
        variant, count() AS visitors, count() FILTER (crossed_over) AS crossovers,
        count() FILTER (bought) AS buyers, buyers / visitors AS p, 1.959964 ^ 2 / visitors AS k
    FROM assigned
    GROUP BY variant
)
SELECT
    * EXCLUDE (p, k),
    p AS conversion_rate,
    (p + k / 2 - sqrt(k * p * (1 - p) + k * k / 4)) / (1 + k) AS rate_low,
    (p + k / 2 + sqrt(k * p * (1 - p) + k * k / 4)) / (1 + k) AS rate_high
FROM counts
