"""Cleaning, profiling and forecasting of electricity load on Spark."""

from loadloom.series import LOAD, Series

__all__ = ["LOAD", "Series"]
