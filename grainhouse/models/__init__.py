"""Forecasting, segmentation and scoring models trained on the warehouse's cumulative tables.

Features are computed in Spark as of a cutoff to prevent leakage of future data into predictions.
Fitted models are saved in the warehouse's `_models` folder.
"""
