"""DataFrame operators.

Operators share three schemas and pass extra columns through unless documented otherwise:

* *points*: ``point_id bigint`` (unique) and ``features array<double>`` (valid vectors);
* *members*: points with a non-null ``cluster_no int``;
* *scans*: repeated measurements, with ``scan_id``, ``point_id``, ``scanned_at`` and ``features``.

Column names passed as arguments are interpolated into SQL, so they must be plain identifiers.
"""
