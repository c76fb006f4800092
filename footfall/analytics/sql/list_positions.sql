-- needs: visit_events
WITH lines AS (
    SELECT DISTINCT
        visit, event_name, event_timestamp AS moment, item.item_id, list_position,
        regexp_extract(page_location, '^[^?#]*') AS page
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS list_position
        FROM visit_events
    )
    WHERE item.item_id IS NOT NULL
), shown AS (
    FROM lines WHERE event_name = 'view_item_list'
), clicks AS (
    SELECT shown.*, click.moment AS clicked_at
    FROM shown JOIN lines click USING (visit, item_id)
    WHERE click.event_name = 'select_item' AND shown.moment <= click.moment
    QUALIFY 1 = row_number() OVER (
        PARTITION BY visit, item_id, click.moment
        ORDER BY shown.moment DESC, shown.list_position, shown.page NULLS LAST
    )
), clicked AS (
    SELECT page, list_position, bool_or(EXISTS (
        FROM lines sale
        WHERE sale.event_name = 'purchase' AND sale.visit = clicks.visit
            AND sale.item_id = clicks.item_id AND sale.moment >= clicks.clicked_at
    )) AS was_bought
    FROM clicks
    GROUP BY visit, moment, page, list_position, item_id
)
SELECT
    page, list_position,
    count(item_id) AS impressions,
    count(was_bought) AS clicked,
    count() FILTER (was_bought) AS bought,
    count(was_bought) / impressions AS click_rate
FROM (FROM shown UNION ALL BY NAME FROM clicked)
GROUP BY page, list_position
