"""Rental marketplace analytics on Spark.

Reads the eight tables of a peer-to-peer vehicle rental marketplace plus its raw write-request log, and
answers the marketplace's questions as DataFrame jobs: availability search, joined order views, revenue
and fleet reports, pricing, data-quality checks, and bulk application of logged requests (register, book,
pay, extend, cancel, return, admin edits) to produce new table snapshots.
"""

from fleetspark.dataset import Dataset, load_dataset

__all__ = ["Dataset", "load_dataset"]
