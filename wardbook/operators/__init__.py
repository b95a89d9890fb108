"""Reusable distributed operators: skew-safe ordered scans, dense numbering
and exact quantiles."""
