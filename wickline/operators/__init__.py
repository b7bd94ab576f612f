"""Reusable DataFrame operators for the analyses. Each stays parallel under heavy key skew."""
