"""threadlens: distributed feature engineering and score prediction for threaded discussions.

Every job is a Spark DataFrame / MLlib plan over a comment export: thread structure,
text statistics, lexicon scores, reply-graph and author-graph metrics, embedding clusters,
and a cross-validated boosted-tree ensemble that predicts each comment's score.
"""

__version__ = "0.1.0"
