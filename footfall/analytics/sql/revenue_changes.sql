-- needs: segment_cube
WITH weeks AS (
    SELECT
        week_start, struct_pack(device_category, traffic_medium) AS segment,
        total_sessions AS s, total_purchases AS p, total_revenue_usd AS r
    FROM segment_cube
    WHERE rolled_up = 2 AND week_start IS NOT NULL
), pairs AS (
    SELECT
        week_start, segment,
        ifnull(earlier.s, 0) AS s0, ifnull(earlier.p, 0) AS p0, ifnull(earlier.r, 0) AS r0,
        ifnull(weeks.s, 0) AS s1, ifnull(weeks.p, 0) AS p1, ifnull(weeks.r, 0) AS r1,
        s0 > 0 AND p0 > 0 AS has_rates
    FROM weeks
    FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks) earlier
        USING (week_start, segment)
), parts AS (
    SELECT
        week_start, segment,
        r1 - r0 AS revenue_change,
        if(has_rates, r0 * (s1 / s0 - 1), 0) AS traffic_effect,
        if(has_rates, r0 * (p1 / p0 - s1 / s0), 0) AS conversion_effect,
        if(has_rates, r1 - r0 * p1 / p0, 0) AS order_value_effect,
        if(has_rates, 0, r1 - r0) AS unexplained
    FROM pairs
    WHERE week_start > (SELECT min(week_start) FROM weeks)
        AND week_start <= (SELECT max(week_start) FROM weeks)
)
SELECT
    week_start, segment.device_category, segment.traffic_medium,
    if(abs(COLUMNS('change|effect|unex')) > 1e-6, COLUMNS('change|effect|unex'), 0)
FROM parts
