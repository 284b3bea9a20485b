"""The forecast feed.

* ``feed``      - batch view of the topic log: routing messages to locations, latest snapshots.
* ``publish``   - sending snapshots and end markers (Kafka or a file topic) and fetching forecasts.
* ``consumer``  - the Structured Streaming consumer: stateful routing, latest-snapshot table,
  streaming hourly table.
"""
