"""Reusable DataFrame transforms that stay distributed under heavy key skew."""
