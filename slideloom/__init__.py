"""Weakly supervised whole-slide image analytics on Apache Spark.

A *case* is a patient, a *slide* is one scanned tissue image, a *patch* is a small square region of a slide, and a *bag*
is the set of feature vectors for a slide's patches. Models are trained on one label per bag.
"""

__version__ = "0.1.0"
