"""Structured Streaming jobs over the event topic.

Every job reads the topic from the earliest record, keeps its progress in a
checkpoint folder so a restart continues where it stopped, and writes each
micro-batch to a folder named after the batch id with overwrite, so a batch
replayed after a failure replaces its own output and changes nothing.
"""
