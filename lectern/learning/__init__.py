"""Topic features and rating models.

A model search fits the same model once per fold and topic count, so this package trains many *fits* together: each
row has a ``fit`` ID, and a single scan of the data updates all fits.
"""
