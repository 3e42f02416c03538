"""Models for climate similarity, rent estimation, event classification and price imputation.

Predictions for labelled rows always come from a model fitted without that row, so each job reports
out-of-sample error.
"""
