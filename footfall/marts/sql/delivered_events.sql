-- Every row of the export, flat, with its date both as text and as read.
SELECT
    event_date AS date_text,
    CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
        THEN try_strptime(event_date, '%Y%m%d')::DATE END AS event_date,
    make_timestamp(event_timestamp) AS event_timestamp,
    event_name,
    user_pseudo_id,
    found[1].int_value AS ga_session_id,
    found[2].int_value AS ga_session_number,
    found[3].int_value AS engagement_time_msec,
    ifnull(found[4].string_value, found[4].int_value::VARCHAR) AS session_engaged,
    found[5].string_value AS page_location,
    found[6].string_value AS page_title,
    found[7].string_value AS page_referrer,
    found[8].string_value AS param_item_id,
    found[9].string_value AS param_item_name,
    ecommerce.transaction_id,
    ecommerce.purchase_revenue_in_usd AS revenue_usd,
    ecommerce.total_item_quantity,
    items,
    device.category AS device_category,
    device.operating_system,
    device.web_info.browser,
    geo.country,
    geo.city,
    raw.traffic_source.source AS traffic_source,
    raw.traffic_source.medium AS traffic_medium,
    raw.traffic_source.name AS traffic_campaign,
    found[10].string_value AS search_term,
    event_params,
    user_id,
    make_timestamp(epoch_us(received_at)) AS received_at
FROM (
    SELECT *, list_transform(
        ['ga_session_id', 'ga_session_number', 'engagement_time_msec', 'session_engaged',
         'page_location', 'page_title', 'page_referrer', 'item_id', 'item_name', 'search_term'],
        lambda wanted: list_filter(event_params, lambda entry: entry.key = wanted)[1].value
    ) AS found
    FROM event_export
) AS raw
