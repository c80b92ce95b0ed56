"""Modelling the trip total: features, exact splits, regressors, evaluation."""
