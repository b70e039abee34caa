"""latentrec: collaborative filtering on large ratings tables with PySpark.

Raw rating files are parsed and quarantined, ratings are profiled and split, user and item
vectors are learned by alternating least squares, and models are evaluated and used to
score the catalogue, in batch (``latentrec.plans``) or as ratings arrive
(``latentrec.streaming``).
"""
