"""reelpulse: film-rating stream analytics on Apache Spark.

The library turns a topic of raw rating messages (``date,film_id,user_id,rate``)
and a CSV film catalogue into:

* final and running per-film statistics over fixed 31-day windows
  (rating count, rating sum, exact distinct users);
* anomaly reports: titles rated both often and highly inside D-day windows
  that slide by one day;
* data-quality views (rejected messages, redeliveries, catalogue rejects,
  late data) and the sinks and scans that move results between stores.

Every job is a chain of ``DataFrame -> DataFrame`` functions, so the same
logic runs over batch tables and Structured Streaming sources.
"""

__version__ = "0.1.0"
