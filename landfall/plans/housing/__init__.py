"""Conform, publish and analyse room and flat listings from two partner feeds."""
