"""Weather and air-quality alerting on Spark.

Station readings are reduced to daily means, joined to the commune's
air-quality index, labelled, published as JSON records, archived from a
stream, and used to train and apply a Naive Bayes alert classifier.
"""

__version__ = "0.1.0"
