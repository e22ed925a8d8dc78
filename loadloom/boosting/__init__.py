"""Gradient-boosted trees with squared-error loss, trained and scored on Spark with one model per key.

Models are stored in a regular DataFrame with one row per tree: the key columns, ``tree_id`` and ``nodes``.
It can be saved, loaded, filtered and analysed like any other table.

MLlib's ``GBTRegressor`` is not used because it fits one model at a time, rejects missing feature values, and
supports neither leaf regularization nor early-stopping patience. Forecasting needs all four capabilities.
"""

import sys

from pyspark import cloudpickle

from loadloom.boosting.cells import TrainingSet, prepare
from loadloom.boosting.scoring import error_curve, predict
from loadloom.boosting.settings import Settings
from loadloom.boosting.training import Fit, fit, fit_candidates

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Fit",
    "Settings",
    "TrainingSet",
    "error_curve",
    "fit",
    "fit_candidates",
    "predict",
    "prepare",
]
