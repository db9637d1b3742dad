"""keyflow: keyed event logs and the tables derived from them, on Spark.

The library reads topic logs (Kafka-shaped envelopes of topic, partition,
offset, timestamp, key and value), decodes their JSON payloads with bad
records set aside, keeps the latest value per key, routes, merges and joins
streams, and computes running and windowed aggregates in event time with
explicit handling of late data.  Every operator is a function from DataFrame
to DataFrame, so the same code serves a batch replay of a log and, where
Spark allows it, a Structured Streaming job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
