"""Fitted models of fares, ratings and driver behaviour."""
