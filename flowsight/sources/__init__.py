"""Readers and writers: Parquet tables, CSV files and Kafka-layout topics."""

from flowsight.sources.tables import read_table, stream_table
