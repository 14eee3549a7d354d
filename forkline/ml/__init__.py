"""Spark ML models for restaurant rating prediction, market segmentation and cuisine recommendations."""
