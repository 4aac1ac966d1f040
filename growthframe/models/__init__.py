"""Curve fitting, segmentation and forecasting models.

Each model takes a panel and the ``keys`` that identify its entities; rows with a null key belong to no entity.
Spark handles grouping and shuffling. Inherently sequential steps run inside the tasks as small NumPy functions, each
processing one entity's daily series or one fixed-size block.
"""
