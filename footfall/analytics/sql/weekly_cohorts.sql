-- needs: visitor_dates, real_orders
WITH weeks AS (
    SELECT DISTINCT
        user_pseudo_id,
        date_trunc('week', first_date)::DATE AS cohort_week,
        date_trunc('week', event_date)::DATE AS monday
    FROM visitor_dates
), grid AS (
    SELECT
        cohort_week,
        unnest(generate_series(0, ((SELECT max(monday) FROM weeks) - cohort_week) // 7))::INTEGER
            AS week_index,
        count(DISTINCT user_pseudo_id) AS cohort_size
    FROM weeks
    GROUP BY cohort_week
), cells AS (
    SELECT
        g.*,
        count(DISTINCT w.user_pseudo_id) AS active_visitors,
        active_visitors / cohort_size AS retention,
        ifnull(sum(o.revenue_usd), 0) AS revenue_usd
    FROM grid g
    LEFT JOIN weeks w ON w.cohort_week = g.cohort_week AND monday = g.cohort_week + 7 * week_index
    LEFT JOIN real_orders o
        ON o.user_pseudo_id = w.user_pseudo_id AND date_trunc('week', o.event_date) = monday
    GROUP BY g.cohort_week, week_index, cohort_size
)
SELECT *, sum(revenue_usd) OVER (PARTITION BY cohort_week ORDER BY week_index) / cohort_size
    AS cumulative_revenue_per_visitor
FROM cells
