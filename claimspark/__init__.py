"""claimspark: work-injury claim analytics on Spark.

Cleans and flattens claim tables into feature rows, builds training sets with reconciled
labels and exact stratified sampling, trains and applies MLlib classifiers, combines part
grades into a final grade and keeps a code vocabulary current, in batch or as streams.
"""
