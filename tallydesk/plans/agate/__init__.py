"""Agate exports: small-type newspaper results listings, as tagged text for the page layout system."""

from tallydesk.plans.agate.general import (
    agate_city_question_sheet,
    agate_city_sheet,
    agate_county_sheet,
    agate_court_sheet,
    agate_general_export,
    agate_legislative_sheets,
    agate_school_question_sheet,
    agate_school_sheet,
)
from tallydesk.plans.agate.primary import agate_primary_sheets

__all__ = [
    "agate_city_question_sheet",
    "agate_city_sheet",
    "agate_county_sheet",
    "agate_court_sheet",
    "agate_general_export",
    "agate_legislative_sheets",
    "agate_primary_sheets",
    "agate_school_question_sheet",
    "agate_school_sheet",
]
