"""DataFrame operators: reduction, joins, thread and tree metrics, text, graphs, vectors,
k-means, folds, preparation, boosting and reports.  Each takes and returns DataFrames."""
