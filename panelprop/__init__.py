"""Spark-native propensity modelling: snapshot alignment, features, quality
checks, rebalancing, model fitting, evaluation, model selection and scoring.

Every data-sized step is a Spark DataFrame or MLlib operation; only small
summaries (matched dates, fitted statistics, coefficients) reach the driver.
"""

__version__ = "0.1.0"
