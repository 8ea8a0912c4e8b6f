"""pagesift: sort large collections of scanned documents with Spark.

The package is organised by role:

* ``functions`` - ``Column -> Column`` helpers (paths, text, wire format, hashing,
  image geometry, prediction decoding).  They are plain Catalyst expressions, so
  they run inside whole-stage codegen and work the same in batch and streaming.
* ``sources`` - reading and writing tables, file listings, topics and file sinks.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning, features,
  metrics, the classifier, topic decoding, routing, image normalisation, text
  extraction).
* ``streaming`` - Structured Streaming jobs (landing the image topic, running
  counts, announcing and routing inbound uploads).
* ``plans`` - end-to-end jobs that read a folder of tables and return a result
  DataFrame; each is what a scheduler would run.
"""

__version__ = "0.1.0"
