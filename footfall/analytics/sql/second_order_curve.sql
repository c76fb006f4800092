-- needs: real_orders
WITH buyers AS (
    SELECT
        list(event_date ORDER BY event_date) AS dates,
        len(dates) > 1 AS repeated,
        (ifnull(dates[2], DATE '2024-03-03') - dates[1])::INTEGER AS waited
    FROM real_orders
    WHERE user_pseudo_id IS NOT NULL AND event_date <= DATE '2024-03-03'
    GROUP BY user_pseudo_id
), steps AS (
    SELECT
        waited AS days_since_first,
        (SELECT count() FROM buyers WHERE waited >= b.waited) AS waiting_buyers,
        count() FILTER (repeated) AS second_orders
    FROM buyers b
    GROUP BY waited
)
SELECT
    *,
    1 - product(1 - second_orders / waiting_buyers) OVER (ORDER BY days_since_first) AS repeat_share
FROM steps
