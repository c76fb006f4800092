-- needs: steps_taken
SELECT
    * EXCLUDE (taken),
    1 IN taken AS step_session_start,
    2 IN taken AS step_view_item,
    3 IN taken AS step_select_item,
    4 IN taken AS step_add_to_cart,
    5 IN taken AS step_begin_checkout,
    6 IN taken AS step_add_payment_info,
    7 IN taken AS step_purchase
FROM (
    SELECT event_date, user_pseudo_id, ga_session_id, list(step_order) AS taken
    FROM steps_taken
    GROUP BY ALL
)
