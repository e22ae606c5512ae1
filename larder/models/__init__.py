"""Prediction, segmentation and recommendation models trained on order history."""
