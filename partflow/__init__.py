"""partflow: Spark analytics for production-line part data.

Parts move through factory stations; each part has one row in three wide,
sparse families (dates, numeric measurements, categories), split into a
labelled train table and an unlabelled test table.  The package profiles and
cleans those tables, derives timing, routing and neighbouring-part features,
encodes and resamples them, trains boosted-tree failure models with MLlib,
picks decision thresholds by Matthews correlation and ranks features across
training runs.  Every operator is a ``DataFrame -> DataFrame`` function.
"""

__version__ = "0.1.0"
