"""featurelab: feature engineering, sampling, scoring and ranking jobs on Spark.

Three domains are covered, each as plain functions from tables to DataFrames:
a mobile app event log (device behaviour features), a monthly bank customer
panel (product recommendations) and labelled photos (grouped folds and class
scores), plus vector and series utilities used to train and evaluate models.
"""
