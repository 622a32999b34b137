"""parcelcalc: the monthly parcel-pricing datasets as Spark jobs.

From shipment scans, announcements, cost facts, contracts and price
conditions it computes per-account costs and cost drivers, trailing
shipment profiles, owner-attributed weight-class distributions, current
price lists and framework-contract roll-ups.  ``plans`` holds the jobs,
``operators`` the DataFrame building blocks, ``functions`` the column
expressions, ``sources`` the readers, writers and versioned datasets, and
``streaming`` the continuously maintained results.
"""

__version__ = "0.1.0"
