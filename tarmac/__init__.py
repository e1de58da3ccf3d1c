"""tarmac: batch analytics for flight punctuality data on Apache Spark.

The package turns landed flight-segment records and raw delimited extracts
into carrier and airport punctuality reports, data-quality profiles and
resized copies for scaling runs.  Every step is a DataFrame transformation
planned by Catalyst; the Spark driver receives only small metadata:
fixed-size sampling histograms, one row per landed file or stream batch,
and the row counts of written outputs.

Layout:

* ``functions``  – column expressions (cleaning, CSV line splitting, rounding)
* ``sources``    – readers, writers, committed outputs and the declared table
* ``operators``  – reusable aggregations, rankings, profiles, samplers and
  line validators
* ``plans``      – the reports and jobs built from those operators
* ``streaming``  – Structured Streaming versions of the reports and ingests
"""

__version__ = "0.1.0"
