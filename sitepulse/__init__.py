"""sitepulse: Spark jobs for multi-site energy and utility telemetry.

The package turns landed vendor JSON into typed reading tables, answers
dashboard questions over those tables (current state, minute series,
integrated energy, top consumers) and maintains them (idempotent appends,
upserts, retention, downsampling).  Everything is expressed with the
DataFrame API so Catalyst can prune, push down and plan the shuffles.

Layout:
    sources    table, payload and configuration-document reads; writers
    functions  column expressions (labels, JSON access, display mappings)
    operators  generic DataFrame transforms (latest rows, minute sums,
               integration, downsampling, throttling, run pairing, ...)
    plans      the named queries and jobs, one module per domain
    streaming  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
