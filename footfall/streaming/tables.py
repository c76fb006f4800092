"""Registry of streaming tables and the functions that start or resume their queries."""

from footfall.streaming.marts import LIVE_DAILY_METRICS, LIVE_SESSIONS
from footfall.streaming.monitors import CHECKOUT_OUTCOMES, HOURLY_REVENUE, LIVE_ACTIVITY
from footfall.streaming.runner import STAGED_EVENTS, start_staging

LIVE_TABLES = (
    LIVE_SESSIONS,
    LIVE_DAILY_METRICS,
    HOURLY_REVENUE,
    LIVE_ACTIVITY,
    CHECKOUT_OUTCOMES,
)

STREAMS = {
    STAGED_EVENTS: start_staging,
    **{table.name: table.start for table in LIVE_TABLES},
}
