"""Pluggable models.

A model is a function that takes Columns and returns a Column. The default models need no pretrained weights;
``lakeworks.models.batch`` wraps any Python model in this interface.
"""
