"""Readers and writers: event store, job dimension, warehouse fact, topic."""
