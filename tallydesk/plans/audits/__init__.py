"""Data quality checks that flag unreliable results for the results desk."""

from tallydesk.plans.audits.feeds import (
    approx_feed_profile,
    feed_freshness,
    race_arithmetic_audit,
    vote_drop_alerts,
)
from tallydesk.plans.audits.lookups import linked_county_groups, lookup_coverage_audit
from tallydesk.plans.audits.reconciliation import (
    source_reconciliation,
    wire_level_reconciliation,
)

__all__ = [
    "approx_feed_profile",
    "feed_freshness",
    "linked_county_groups",
    "lookup_coverage_audit",
    "race_arithmetic_audit",
    "source_reconciliation",
    "vote_drop_alerts",
    "wire_level_reconciliation",
]
