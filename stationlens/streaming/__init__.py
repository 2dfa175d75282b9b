"""Streaming jobs. Each returns a configured writer; the caller sets a trigger and starts it.

No job sets a watermark, because a backlog may arrive weeks late and must still be processed. To avoid unbounded
growth of Spark's state store, the jobs keep all of their state in their output tables instead.
"""
