"""Spark ML models of the vote count. Each job saves its model along with evaluation metrics or scaling statistics."""

from tallydesk.plans.models.clusters import precinct_clusters
from tallydesk.plans.models.forecast import final_share_forecast
from tallydesk.plans.models.leads import lead_holds_classifier

__all__ = ["final_share_forecast", "lead_holds_classifier", "precinct_clusters"]
