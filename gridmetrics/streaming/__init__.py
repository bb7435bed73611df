"""Structured Streaming jobs.

Every ``start_*`` function takes a stream of readings, an output folder, a checkpoint and a trigger,
and returns the running query. Simple per-meter aggregations use Spark's stateful operators. Jobs that
process each meter's rows in order, or join them to the meter registry, store their state in a table instead, so that
a skewed meter's rows in a micro-batch can still be split across many tasks.
"""
