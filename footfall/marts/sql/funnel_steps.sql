SELECT funnel_step, step_order::INTEGER AS step_order
FROM unnest([
    'session_start', 'view_item', 'select_item', 'add_to_cart', 'begin_checkout',
    'add_payment_info', 'purchase'
]) WITH ORDINALITY AS steps(funnel_step, step_order)
