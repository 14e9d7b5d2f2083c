"""Feature encoders, Naive Bayes count tables, logistic regression and evaluation."""
