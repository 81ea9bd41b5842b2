"""Marketplace unit economics, demand forecasting and credit-score analysis on Spark."""

from tallyworks.period import Period
from tallyworks.session import build_session

__all__ = ["Period", "build_session"]
