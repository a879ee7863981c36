"""Detect tampered and cloned cards from balance discontinuities."""
