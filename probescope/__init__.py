"""probescope: Wi-Fi probe-request analytics on Spark.

Probe requests are the frames a phone or laptop sends while looking for known
networks.  They reveal the device (its MAC address), its maker (the OUI prefix
of the MAC) and, for directed probes, the names of the networks it has joined
before (its preferred network list, PNL).  This package turns broker records
of probe lines, raw radiotap capture packets, the OUI vendor registry and
dashboard telemetry posts into the counts, breakdowns, histograms, graph
statistics and Adamic-Adar device links that a probe analysis needs, as plain
``DataFrame -> DataFrame`` functions that work on batch and streaming input.

Layout:

* ``functions``  column expressions shared by the operators;
* ``sources``    readers for tables, broker topics, capture files and the registry;
* ``operators``  the transformations and aggregates;
* ``plans``      end-to-end jobs that read tables and write reports or tables;
* ``streaming``  long-running Structured Streaming jobs;
* ``sinks``      report, broker and telemetry writers.
"""

__version__ = "0.1.0"
