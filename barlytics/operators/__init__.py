"""DataFrame -> DataFrame operators over many series at once.

A series is the rows sharing the values of ``keys`` (by default the ticker),
ordered by ``order`` (by default the bar date).  Every window is partitioned
by the series keys, so a series is processed by one task in date order while
series spread over the cluster.  A daily series is bounded by the calendar
(about 252 rows a year), which bounds the rows any one task holds.
"""
