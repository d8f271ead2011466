"""Default parameter values for queries against a snapshot."""

from datetime import UTC, datetime

NOW = datetime(2025, 9, 30, 23, tzinfo=UTC)
TODAY = NOW.date()
# Vendor tag that identifies the compute platform's line items in the cloud provider's charges.
VENDOR = "acme"
# Default user for the row-level security queries and default project for the trend chart.
USER = "fin.analyst@corp.example"
PROJECT = "prj-shared-platform"
