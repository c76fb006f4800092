"""Definitions and storage for the staging view and the five data marts."""
