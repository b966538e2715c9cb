"""Earthquake warehouse pipeline on Spark."""
