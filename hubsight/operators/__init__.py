"""DataFrame operators: cleaning, features, reports, segments, regression,
spatial joins and the activity change feed."""
