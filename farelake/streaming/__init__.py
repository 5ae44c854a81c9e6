"""Streaming queries that populate published tables.

Rides arrive weeks late and out of order, so no watermark could safely close a window and a state
store would grow without bound. These queries keep their state in partitioned Parquet tables
instead, and each micro-batch reads only the state it can affect.
"""
