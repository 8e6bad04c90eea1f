"""Whole jobs composed from the operators: model builds, collection cycles and back-fills."""
