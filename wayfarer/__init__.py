"""wayfarer: transport and location analytics on Spark.

Workloads, each a set of DataFrame operators plus an end-to-end job:

* flight delays: profiling, class rebalancing, a tuned random forest and its evaluation;
* the flight route graph: degrees, triplets, neighbour aggregation and PageRank;
* ride pickups: k-means zones and demand by zone and hour;
* the pickup message stream: decode, validate, score against saved zones, upsert by key;
* satellite fire detections: bounding box, k-means zones and nearest-zone lookup.

Operators take and return DataFrames; they never create a session, print, or collect
anything larger than a fitted model or a bounded dictionary.
"""

__version__ = "0.1.0"
