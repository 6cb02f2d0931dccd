"""Fitted models that complement the neighbourhood recommenders."""
