"""Intermediate tables that outlive the executors which computed them."""

from salesmart.session import stored

__all__ = ["stored"]
