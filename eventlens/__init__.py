"""eventlens: e-commerce event-stream analytics as Spark DataFrame jobs.

Trending items and pages over sliding windows, page views and visitors,
marketing and ad-click counts with click-fraud capping, login-failure
alerts, order-payment timeouts, payment-to-receipt reconciliation and
late-data handling.  Every job is a DataFrame plan that Catalyst
optimises; streaming forms run on Structured Streaming.
"""

__version__ = "0.1.0"
