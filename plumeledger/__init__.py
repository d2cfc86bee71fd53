"""Facility greenhouse-gas reports joined to pollution-prevention plans, on Spark."""

from plumeledger.ledger import Ledger
from plumeledger.session import build_session

__all__ = ["Ledger", "build_session"]
