"""Rent models: boosted trees, baselines, cross-validation, blending and scoring."""
