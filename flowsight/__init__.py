"""flowsight: explainable intrusion detection on network-flow data, built on Spark.

The package cleans and encodes labelled flow tables, profiles them, selects
features by rank correlation, balances classes, trains and compares MLlib
classifiers, scores batches and Kafka-style streams, keeps monitoring counters
and an alert log, and explains each verdict with Shapley attributions.  Every
job is a DataFrame plan: Spark partitions, shuffles and checkpoints the work.

Layout:
    flowsight.schema      flow record schema, vocabularies, feature lists
    flowsight.sources     table, CSV and Kafka readers and writers
    flowsight.functions   column expressions shared by batch and stream jobs
    flowsight.operators   reusable DataFrame operators
    flowsight.plans       end-to-end jobs, one function per job
    flowsight.streaming   Structured Streaming jobs
"""

__version__ = "0.1.0"
