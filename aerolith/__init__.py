"""Aerolith: data-quality, privacy and KPI jobs for airline operations data on Spark.

The library turns raw flight, booking, payment and passenger sheets into
trusted tables. It offers two cleaning profiles over one operator library:

* ``medallion``: bronze (text landing), silver (cleaned, masked, first row per
  key) and gold (star schema plus four KPI tables).
* ``audited``: flagged rather than silently fixed records, a row-level anomaly
  log, salted hashing of personal data and seven KPI tables.

Everything is expressed with the DataFrame API so Catalyst plans the work.
"""

__version__ = "0.1.0"
