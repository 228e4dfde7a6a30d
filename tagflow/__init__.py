"""tagflow: dictionary-driven record tagging, feature encoding and outcome models on Spark.

The library turns raw premium-debit records into tag codes drawn from a tag
dictionary, encodes the tags as feature vectors and trains, evaluates, saves
and applies Naive Bayes, logistic regression and clustering models.  Every
function takes and returns Spark DataFrames (or fitted Spark ML models); the
driver only ever holds configuration, vocabularies and model parameters.
"""

__version__ = "0.1.0"
