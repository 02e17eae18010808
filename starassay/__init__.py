"""Estimate how many of a repository's stars are inauthentic, for any number of repositories."""

from starassay.jobs.results import published_results, register_views
from starassay.plans.activity import detect_from_activity, label_from_activity
from starassay.plans.profiles import detect_from_profiles
from starassay.rules import ActivityRules, DayRange, ProfileRules
from starassay.sources.inputs import Inputs
from starassay.toolkit.keyed import KeyedTable
from starassay.toolkit.scratch import scratch_scope
from starassay.toolkit.tables import Table

__all__ = [
    "ActivityRules",
    "DayRange",
    "Inputs",
    "KeyedTable",
    "ProfileRules",
    "Table",
    "detect_from_activity",
    "detect_from_profiles",
    "label_from_activity",
    "published_results",
    "register_views",
    "scratch_scope",
]
