"""Models for device classification, forecasting, segmentation and campaign effects.

Features are aggregated in Spark, and models are fitted with MLlib or further aggregations.
Training is deterministic regardless of row order or file layout.
"""
