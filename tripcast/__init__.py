"""tripcast: shopping-trip analytics and classification on Spark.

Point-of-sale scan lines go in; data-quality profiles, decoded barcodes, aligned
vocabularies, per-visit feature blocks, rebalanced training sets, fitted trip
classifiers and their evaluation come out.  Every step is a DataFrame job, so
the same code runs on a laptop session and on a large cluster.
"""

from tripcast.functions.classes import TRIP_CLASSES

__all__ = ["TRIP_CLASSES"]
