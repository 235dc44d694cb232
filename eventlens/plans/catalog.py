"""Names of the jobs, for the command line and the tests."""

from __future__ import annotations

from eventlens.plans import business, ingest, journeys, logins, marketing, orders, pages, traffic, traffic_loads, trending
from eventlens.streaming import alerts, emitted, item_rankings, page_rankings
from eventlens.streaming import jobs as streams
from eventlens.streaming import marketing as marketing_streams

JOBS = {
    "hot_items": trending.hot_items,
    "item_window_counts": trending.item_window_counts,
    "hot_items_report": trending.hot_items_report,
    "page_views": traffic.page_views,
    "unique_visitors": traffic.unique_visitors,
    "unique_visitors_bitmap": traffic.unique_visitors_bitmap,
    "unique_visitors_running": traffic.unique_visitors_running,
    "unique_visitors_approx": traffic.unique_visitors_approx,
    "hourly_traffic": traffic.hourly_traffic,
    "hourly_traffic_loads": traffic_loads.hourly_traffic_loads,
    "hot_pages": pages.hot_pages,
    "page_window_counts": pages.page_window_counts,
    "hot_pages_on_time": pages.hot_pages_on_time,
    "hot_pages_report": pages.hot_pages_report,
    "page_event_lateness": pages.page_event_lateness,
    "late_page_events": pages.late_page_events,
    "hot_pages_revisions": pages.hot_pages_revisions,
    "ingest_access_log": ingest.ingest_access_log,
    "access_log_rejects": ingest.access_log_rejects,
    "channel_counts": marketing.channel_counts,
    "ad_clicks_kept": marketing.ad_clicks_kept,
    "ad_blacklist": marketing.ad_blacklist,
    "ad_blacklist_no_reset": marketing.ad_blacklist_no_reset,
    "ad_clicks_by_province": marketing.ad_clicks_by_province,
    "login_fail_bursts": logins.login_fail_bursts,
    "login_fail_consecutive": logins.login_fail_consecutive,
    "login_fail_pattern": logins.login_fail_pattern,
    "order_timeouts": orders.order_timeouts,
    "order_status": orders.order_status,
    "tx_reconcile": orders.tx_reconcile,
    "tx_reconcile_keys_only": orders.tx_reconcile_keys_only,
    "tx_unmatched_pays": orders.tx_unmatched_pays,
    "tx_unmatched_receipts": orders.tx_unmatched_receipts,
    "order_payment_audit": orders.order_payment_audit,
    "ingest_behavior_feed": ingest.ingest_behavior_feed,
    "behavior_feed_rejects": ingest.behavior_feed_rejects,
    "ingest_behavior_feed_stream": streams.ingest_behavior_feed_stream,
    "ingest_access_log_stream": streams.ingest_access_log_stream,
    "hot_items_stream": item_rankings.hot_items_stream,
    "hot_pages_stream": page_rankings.hot_pages_stream,
    "late_page_events_stream": page_rankings.late_page_events_stream,
    "page_window_counts_upsert": streams.page_window_counts_upsert,
    "page_views_stream": streams.page_views_stream,
    "unique_visitors_stream": streams.unique_visitors_stream,
    "unique_visitors_bitmap_upsert": streams.unique_visitors_bitmap_upsert,
    "channel_counts_stream": marketing_streams.channel_counts_stream,
    "ad_clicks_stream": marketing_streams.ad_clicks_stream,
    "ad_blacklist_stream": marketing_streams.ad_blacklist_stream,
    "login_fail_consecutive_stream": streams.login_fail_consecutive_stream,
    "login_fail_pattern_stream": emitted.login_fail_pattern_stream,
    "login_fail_bursts_stream": emitted.login_fail_bursts_stream,
    "order_timeouts_stream": streams.order_timeouts_stream,
    "order_status_stream": emitted.order_status_stream,
    "tx_reconcile_stream": streams.tx_reconcile_stream,
    "order_status_emitted": emitted.order_status_emitted,
    "login_fail_bursts_emitted": emitted.login_fail_bursts_emitted,
    "tx_reconcile_emitted": emitted.tx_reconcile_emitted,
    "marketing_counts_live": marketing_streams.marketing_counts_live,
    "hot_items_reports_stream": item_rankings.hot_items_reports_stream,
    "daily_business_report": business.daily_business_report,
    "hot_pages_emitted": page_rankings.hot_pages_emitted,
    "alert_feed": alerts.alert_feed,
    "web_visits": journeys.web_visits,
    "ad_conversions": journeys.ad_conversions,
    "account_takeovers": journeys.account_takeovers,
}
